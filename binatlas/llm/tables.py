"""Read the corpus tables and filter their rows by id, avoiding text shuffles where possible."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, max_by, struct

from binatlas import storage
from binatlas.primitives.columns import select_columns, quoted
from binatlas.scratch import materialize_with_count

# Maximum number of 8-byte ids to broadcast; larger sets use a shuffle join.
BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(
        storage.escape_glob(storage.join_path(data_dir, f"{name}.parquet"))
    )


def select_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select `key` and `text`, replacing null text with an empty string.

    Other columns are dropped first so that they cannot cause conflicts.
    """
    return select_columns(df, "text", [key, "text"]).select(
        col(key).cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def select_pages(pages: DataFrame) -> DataFrame:
    """Select `page_id`, `url` and `html`, replacing null HTML with an empty string."""
    return select_columns(pages, "pages", ["page_id", "url", "html"]).selectExpr(
        "CAST(page_id AS long)",
        "CAST(url AS string)",
        "coalesce(CAST(html AS string), '') AS html",
    )


@dataclass(frozen=True)
class IdSet:
    """A materialized set of ids and its size. The only column of `ids` is the join key."""

    ids: DataFrame
    size: int

    @classmethod
    def of(cls, ids: DataFrame) -> "IdSet":
        return cls(*materialize_with_count(ids))

    def select_from(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def remove_from(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        ids = broadcast(self.ids) if self.size <= BROADCAST_IDS else self.ids
        return df.join(ids, self.ids.columns, how).select(*map(quoted, df.columns))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop null ids and deduplicate on `key`, keeping the row with the greatest `by` values.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    counts = df.groupBy(key).agg(count("*").alias("copies"))
    duplicate_ids = IdSet.of(counts.filter("copies > 1").select(key))
    if not duplicate_ids.size:
        return df
    # Order by a struct so that max_by ranks nulls lowest instead of skipping them.
    max_row = max_by(struct(*map(quoted, df.columns)), struct(*by))
    deduplicated_df = duplicate_ids.select_from(df).groupBy(key).agg(max_row.alias("r"))
    return duplicate_ids.remove_from(df).union(deduplicated_df.select("r.*"))
