"""Streaming jobs that deduplicate and aggregate coverage lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, shiftright
from pyspark.sql.streaming import StreamingQuery

from binatlas.functions.numbers import total
from binatlas.functions.time import utc_date
from binatlas.operators import metrics
from binatlas.operators.binning import count_assignments
from binatlas.primitives.columns import parse_numbers
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import materialize
from binatlas.sources.batch_table import with_batch_id
from binatlas.streaming.base import StreamJob

_DAILY_COUNT_COLUMNS = ("line_count", "bad_lines", "zero_lines", "mapped_reads")


class LineDeduplicationJob(StreamJob):
    """Deduplicates a stream by `line_id`, regardless of how late a duplicate arrives.

    Seen IDs are stored in a bitmap bucketed by ID range, so a batch reads only the buckets it
    needs. Duplicates within a batch are combined map-side, so a hot line does not cause skew.
    """

    def apply_new_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Apply previously unseen lines to the stored tables. Must be idempotent."""
        raise NotImplementedError

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        seen_table = self._table(
            "seen_lines", _merge_seen_bitmaps, bucket_by="shiftright(word, 14)"
        )
        # This table is written last, so either the whole batch is committed or it is unchanged.
        if batch_id < seen_table.next_batch_id():
            return
        bit_mask = expr("shiftleft(1L, int(line_id & 63))")
        bitmap_columns = {"word": shiftright("line_id", 6), "bit": bit_mask}
        new_lines = batch_lines = materialize(batch.distinct()).withColumns(
            bitmap_columns
        )
        if batch_id:
            seen_bitmaps = _merge_seen_bitmaps(seen_table.rows_near(batch_lines))
            new_lines = batch_lines.join(seen_bitmaps, "word", "left").filter(
                "coalesce(bits & bit, 0) = 0"
            )
        self.apply_new_lines(new_lines.select(*batch.columns), batch_id)
        seen_table.add(batch_id, batch_lines.selectExpr("word", "bit AS bits"))


class SampleAbundance(LineDeduplicationJob):
    """Incrementally updates the bin abundances of each sample."""

    def start(self, coverage: DataFrame, assignments: DataFrame) -> StreamingQuery:
        distinct_assignments = assignments.select("line_id", "contig", "bin").distinct()
        self._counts = materialize(count_assignments(distinct_assignments))
        valid_coverage = coverage.select(
            "line_id", "sample_id", "rname", "numreads"
        ).dropna(subset=["sample_id", "rname"])
        return self._start(valid_coverage)

    def apply_new_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Add the new read counts, then recompute relative abundances for the affected samples."""
        reads_table = self._table("reads", metrics.add_bin_reads, bucket_by="sample_id")
        new_reads = materialize(
            metrics.sum_reads(metrics.get_contig_reads(lines), self._counts)
        )
        reads_table.add(batch_id, new_reads)
        affected_samples = new_reads.select("sample_id").distinct()
        read_totals = metrics.add_bin_reads(
            join_lookup(
                reads_table.rows_near(affected_samples), affected_samples, ["sample_id"]
            )
        )
        self._abundance.add(
            batch_id,
            with_batch_id(metrics.compute_sample_abundance(read_totals), batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current `(sample_id, mag_id, reads_in_bin, relative_abundance)` rows."""
        return self._abundance.read().drop("batch_id", "reads_total")

    @property
    def _abundance(self):
        return self._keyed_table("abundance", ["sample_id", "mag_id"])


class DailyCoverage(LineDeduplicationJob):
    """Monitors the volume and quality of coverage data by UTC write date."""

    def start(self, coverage: DataFrame) -> StreamingQuery:
        lines = parse_numbers(coverage, ["endpos", "numreads"]).select(
            "line_id",
            "sample_id",
            utc_date(col("written_at")).alias("written_on"),
            expr(
                "bigint(rname IS NULL OR endpos IS NULL OR numreads IS NULL) AS bad_lines"
            ),
            expr("bigint(numreads <=> 0) AS zero_lines"),
            col("numreads").alias("mapped_reads"),
        )
        return self._start(lines)

    def apply_new_lines(self, lines: DataFrame, batch_id: int) -> None:
        self._sample_days.add(
            batch_id, lines.drop("line_id").selectExpr("*", "1L AS line_count")
        )

    def read(self) -> DataFrame:
        """Return daily coverage metrics.

        Counts lines, distinct samples, unparsable lines, zero-read lines and mapped reads.
        """
        return (
            self._sample_days.read()
            .groupBy("written_on")
            .agg(count("sample_id").alias("samples"), *_daily_sum_aggregations())
            .select("written_on", "line_count", "samples", *_DAILY_COUNT_COLUMNS[1:])
        )

    @property
    def _sample_days(self):
        return self._table(
            "sample_days",
            lambda df: df.groupBy("written_on", "sample_id").agg(
                *_daily_sum_aggregations()
            ),
        )


def _merge_seen_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(bit_or("bits").alias("bits"))


def _daily_sum_aggregations():
    count_aggregations = [F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS[:-1]]
    return [*count_aggregations, total("mapped_reads").alias("mapped_reads")]
