"""Column name utilities. Names match exactly, regardless of the session's case sensitivity."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from binatlas.functions.numbers import finite_or_null, to_number


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(
    df: DataFrame,
    table_name: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select the `required` columns and any `optional` columns that exist.

    Raises ValueError, with `table_name` in the message, if a required column is missing.
    """
    names = df.columns
    missing = [name for name in required if name not in names]
    if missing:
        raise ValueError(
            f"The {table_name} table lacks the column(s) {missing}; it has {names}"
        )
    return _select_renamed(df, names, [*required, *(n for n in optional if n in names)])


def strip_header_hash(df: DataFrame) -> DataFrame:
    """Strip leading `#` from column names. If stripped names collide, keep the first column."""
    names = [name.lstrip("#") for name in df.columns]
    return df if names == df.columns else _select_renamed(df, names, names)


def deduplicate_column_names(
    names: Iterable[str], used_names: Iterable[str]
) -> dict[str, str]:
    """Map each of `names` to a unique, non-empty column name that is not in `used_names`.

    Spark resolves names case-insensitively, so any collision, ignoring case, gets a numeric suffix.
    """
    used_names, aliases = {name.lower() for name in used_names}, {}
    for name in names:
        base = name or "unnamed"
        candidates = chain([base], (f"{base}_{suffix}" for suffix in count(2)))
        aliases[name] = next(
            alias for alias in candidates if alias.lower() not in used_names
        )
        used_names.add(aliases[name].lower())
    return aliases


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows. Missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def parse_numeric_column(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to double. Unparsable or non-finite values become null."""
    if isinstance(df.schema[name].dataType, NumericType):
        return finite_or_null(col(name).cast("double"))
    return to_number(col(name).cast("string"))


def parse_numbers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert the named columns to double. Unparsable or non-finite values become null."""
    return df.withColumns({name: parse_numeric_column(df, name) for name in names})


def _select_renamed(
    df: DataFrame, names: list[str], output_cols: Sequence[str]
) -> DataFrame:
    output_cols = list(dict.fromkeys(output_cols))
    positional_df = df.toDF(*[f"_{position}" for position in range(len(names))])
    return positional_df.select(
        *[f"_{names.index(name)}" for name in output_cols]
    ).toDF(*output_cols)
