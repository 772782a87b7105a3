"""Persistent tables that upsert reprocessed, replayed and late-arriving results.

Each `upsert` applies one batch by ID and skips batches that are already stored.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from binatlas.operators.catalog import MAG_COLUMNS
from binatlas.operators.coverage import MEASUREMENT_KEY, parse_measurements
from binatlas.operators.taxonomy import parse_annotations
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.picking import latest_row
from binatlas.sources.batch_table import BatchTable


class LatestCoverageTable:
    """Stores the latest parsed coverage measurement for each contig and sample."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, partial(latest_row, keys=MEASUREMENT_KEY))

    def upsert(self, batch_id: int, coverage: DataFrame) -> None:
        self.table.add(batch_id, parse_measurements(coverage))

    def read(self) -> DataFrame:
        return self.table.read()


class LatestTaxonomyTable:
    """Stores the latest classification for each genome, split into taxonomic ranks."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, partial(latest_row, keys=["mag_id"]))

    def upsert(self, batch_id: int, taxonomy: DataFrame) -> None:
        self.table.add(
            batch_id, parse_annotations(taxonomy).filter("mag_id IS NOT NULL")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CatalogTable:
    """Stores the MAG tables of successive deliveries, merged on `mag_id`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path)

    def upsert(self, batch_id: int, mag_table: DataFrame) -> None:
        """Upsert the distinct rows of `mag_table`, replacing stored rows with the same `mag_id`.

        Values are copied without recomputation. `merge_action` records whether the latest merge
        `inserted`, `replaced` or `kept` a genome.
        """
        incoming = mag_table.select(*MAG_COLUMNS).distinct()
        is_first_batch = self.table.next_batch_id() == 0
        existing = (
            incoming.limit(0) if is_first_batch else self.read().select(*MAG_COLUMNS)
        )
        unchanged = join_lookup(
            existing, incoming.select("mag_id").distinct(), ["mag_id"], "left_anti"
        )
        existing_ids = existing.selectExpr(
            "mag_id", "'replaced' AS merge_action"
        ).distinct()
        merged = join_lookup(incoming, existing_ids, ["mag_id"], "left").fillna(
            {"merge_action": "inserted"}
        )
        self.table.replace(
            batch_id,
            merged.unionByName(unchanged.withColumn("merge_action", lit("kept"))),
        )

    def read(self) -> DataFrame:
        return self.table.read()


def split_into_backfill_batches(table: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a loaded table into `num_batches` ranges of `line_id` for an incremental backfill.

    Tables are written in load order, so each range filter skips most row groups.
    """
    min_id, max_id = (
        bound or 0 for bound in table.agg(F.min("line_id"), F.max("line_id")).first()
    )
    bounds = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        table.filter(col("line_id").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]
