"""Incrementally update genome sizes and pooled abundances from new coverage and assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from binatlas import storage
from binatlas.functions.numbers import to_bigint, total
from binatlas.operators.binning import get_contig_bin_map
from binatlas.operators.metrics import compute_pooled_abundance
from binatlas.primitives.columns import parse_numbers
from binatlas.primitives.joins import join_lookup
from binatlas.session import run_in_parallel
from binatlas.sources.batch_table import BatchTable


class IncrementalBinMetrics:
    """Per-bin metrics stored in `folder` that match a full recomputation after every batch.

    Raw coverage is read once and aggregated to one row per contig, regardless of the number of
    samples. This state also includes contigs that have not been assigned to a bin yet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._contigs = BatchTable(
            spark, storage.join_path(folder, "contigs"), _merge_contigs
        )
        self._counts = BatchTable(
            spark, storage.join_path(folder, "assignments"), _merge_assignments
        )
        self._metrics = BatchTable(spark, storage.join_path(folder, "metrics"))

    def update(
        self, batch_id: int, coverage: DataFrame, assignments: DataFrame
    ) -> None:
        """Apply a batch of new coverage and assignment rows. Replaying a batch is idempotent."""
        parsed_coverage = parse_numbers(
            coverage.filter("rname IS NOT NULL"), ["endpos", "numreads"]
        )
        contigs = parsed_coverage.selectExpr(
            "rname AS contig", "endpos AS length", "numreads AS reads"
        )
        assignment_counts = get_contig_bin_map(assignments).selectExpr(
            "*", "1L AS copies"
        )
        run_in_parallel(
            self._spark,
            lambda: self._contigs.add(batch_id, contigs),
            lambda: self._counts.add(batch_id, assignment_counts),
        )
        bin_totals = (
            join_lookup(self._counts.read(), self._contigs.read(), ["contig"])
            .groupBy("mag_id")
            .agg(
                to_bigint(total("length")).alias("genome_size"),
                total(col("reads") * col("copies")).alias("reads_in_bin"),
            )
        )
        self._metrics.replace(batch_id, compute_pooled_abundance(bin_totals))

    def read(self) -> DataFrame:
        """Return `(mag_id, genome_size, reads_in_bin, relative_abundance)` for each bin.

        The metrics reflect the last completed batch.
        """
        return self._metrics.read()


def _merge_contigs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("contig").agg(
        F.max("length").alias("length"), F.sum("reads").alias("reads")
    )


def _merge_assignments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("contig", "mag_id").agg(F.sum("copies").alias("copies"))
