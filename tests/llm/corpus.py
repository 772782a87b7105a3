"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

WORDS = [
    "".join(parts)
    for parts in product(["ka", "lo", "mi", "ne", "pu", "ré", "si"], repeat=3)
]
FUNCTION_WORDS = "the of and to in a is that".split()

# Extra input columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words matches score spans ids shard block fingerprint n_shingles component_id copies r "
    "keep perplexity bin held_out seed item item_id coverage start n_tokens file offset part key "
    "refers_to digest payload dimensions groups rank query_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Tab\tand\x0bform\x0cfeed\r\nand\x00nul",
    "ÀÉ İ ß ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} no\N{NO-BREAK SPACE}break 日本語 🙂👩‍🔬",
    "x" * 70_000,
    "again " * 30_000,
]


def generate_prose(seed: int, length: int) -> list[str]:
    """Generate Zipf-distributed content words, most of them preceded by a function word."""
    rng, words = random.Random(seed), []
    for word in rng.choices(
        WORDS, [1 / rank for rank in range(5, len(WORDS) + 5)], k=length
    ):
        words += [rng.choice(FUNCTION_WORDS), word] if rng.random() < 0.6 else [word]
    return words[:length]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame with extra columns operators must ignore."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_edge_case_ids(texts: list[str | None]) -> list[tuple]:
    """Assign ids from -2, then add a duplicate row, a duplicate id with empty text and a null id."""
    rows = list(enumerate(texts, -2))
    return [*rows, rows[-1], (rows[-1][0], ""), (None, texts[-1])]


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Keep the lexicographically greatest text per non-null id, as the id-keyed operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
