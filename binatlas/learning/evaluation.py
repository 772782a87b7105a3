"""Train/test splitting and model evaluation results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for all rows and the test score, which is None if the test set is empty."""

    predictions: DataFrame
    test_rows: int
    score: float | None


def data_split(label: Column, is_held_out: Column) -> Column:
    """Assign each row to the `unlabeled`, `test` or `train` split.

    Deriving `is_held_out` from IDs keeps the assignment stable as the data grows.
    """
    return (
        when(label.isNull(), "unlabeled").when(is_held_out, "test").otherwise("train")
    )
