"""Assembly contiguity statistics, sequencing depth and outlier contig detection for each genome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, greatest, lit, when

from binatlas.functions.numbers import to_bigint
from binatlas.operators.binning import get_distinct_memberships
from binatlas.operators.coverage import latest_coverage
from binatlas.operators.metrics import get_contig_lengths
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.ordering import scan_in_order, with_range_buckets

_SAMPLE_BIN_KEYS = ["sample_id", "mag_id"]
_DEPTH_ORDER = ["meandepth", "contig"]


def compute_assembly_stats(coverage: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each bin's contig count, total length, longest contig length, N50 and L50.

    With contigs sorted by descending length, L50 is the number needed to reach half the total
    length, and N50 is the length of the last of those contigs.
    """
    lengths = get_contig_lengths(coverage).filter("length >= 1")
    length_histogram = (
        join_lookup(get_distinct_memberships(assignments), lengths, ["contig"])
        .groupBy("mag_id", expr("length - length % 1").alias("length"))
        .agg(count("*").alias("contigs"))
        .withColumn("longest_first", -col("length"))
    )
    sum_exprs = {"bases": expr("length * contigs"), "contigs": col("contigs")}
    bases_needed = col("bases_total") / 2 - col("bases_before")
    reaches_half = sum_exprs["bases"] >= bases_needed
    contigs_needed = col("contigs_before") + ceil(
        greatest(bases_needed, lit(0)) / col("length")
    )
    return (
        scan_in_order(length_histogram, ["mag_id"], ["longest_first"], sum_exprs)
        .groupBy("mag_id")
        .agg(
            F.sum("contigs").alias("contigs"),
            to_bigint(F.max("bases_total")).alias("total_length"),
            to_bigint(F.max("length")).alias("longest"),
            to_bigint(F.max(when(reaches_half, col("length")))).alias("n50"),
            F.min(when(reaches_half, contigs_needed)).alias("l50"),
        )
    )


class BinDepths:
    """The latest valid coverage measurement for each sample, bin and contig.

    Rows are range-bucketed by ascending depth, so finding a median only requires counting within
    one bucket, and large bins are distributed across tasks.

    With `keep_unassigned`, the same pass populates `unassigned` with `(sample_id, contig, meandepth)`
    for unbinned contigs. Only the depth has to be valid for these rows.
    """

    def __init__(
        self, coverage: DataFrame, assignments: DataFrame, keep_unassigned: bool = False
    ):
        depths = (
            latest_coverage(
                coverage, ["endpos", "covbases", "meandepth"], by_contig=True
            )
            .filter("meandepth >= 0")
            .selectExpr(
                "sample_id", "rname AS contig", "endpos", "covbases", "meandepth"
            )
            .join(
                get_distinct_memberships(assignments),
                "contig",
                "left" if keep_unassigned else "inner",
            )
            .filter("mag_id IS NULL OR (endpos > 0 AND covbases >= 0)")
        )
        bucketed = with_range_buckets(depths, _SAMPLE_BIN_KEYS, _DEPTH_ORDER)
        self._rows = bucketed.filter("mag_id IS NOT NULL")
        self.unassigned = bucketed.filter("mag_id IS NULL").select(
            "sample_id", "contig", "meandepth"
        )

    def summary(self) -> DataFrame:
        """Compute length-weighted mean depth, lower median depth and breadth per sample and bin."""
        sum_exprs = {
            "contigs": lit(1),
            "length": col("endpos"),
            "bases": expr("meandepth * endpos"),
            "covered": col("covbases"),
        }
        # Tie order does not affect the median, so contig names can be left out of the shuffle.
        return (
            scan_in_order(self._rows, _SAMPLE_BIN_KEYS, ["meandepth"], sum_exprs)
            .filter("contigs_before = (contigs_total - 1) DIV 2")
            .selectExpr(
                *_SAMPLE_BIN_KEYS,
                "contigs_total AS contigs",
                "bases_total / length_total AS mean_depth",
                "meandepth AS median_depth",
                "covered_total / length_total AS breadth",
            )
        )

    def outliers(
        self,
        factor: float = 2,
        min_contigs: int = 3,
        min_depth: float = 1,
        min_samples: int = 3,
    ) -> DataFrame:
        """Find contigs that are depth outliers in most eligible samples (likely contamination).

        An outlier is more than `factor`-fold above or below its bin's median depth. A sample is
        eligible for a bin if it has at least `min_contigs` of the bin's contigs and a median depth
        of at least `min_depth`. A contig must appear in at least `min_samples` eligible samples.
        """
        depth = col("meandepth")
        median = col("median_depth")
        eligible_samples = self.summary().filter(
            (col("contigs") >= min_contigs) & (median >= min_depth)
        )
        is_outlier = (depth > median * factor) | (depth < median / factor)
        return (
            join_lookup(self._rows, eligible_samples, _SAMPLE_BIN_KEYS)
            .groupBy("mag_id", "contig")
            .agg(
                count("*").alias("samples_judged"),
                count_if(is_outlier).alias("samples_off"),
            )
            .filter(col("samples_judged") >= min_samples)
            .filter("2 * samples_off > samples_judged")
        )
