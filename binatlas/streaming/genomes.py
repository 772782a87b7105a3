"""Streaming jobs that combine two input streams describing the same genomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from binatlas.operators import catalog, metrics
from binatlas.operators.binning import count_assignments, get_first_scores
from binatlas.operators.taxonomy import TAXONOMY_COLUMNS, parse_annotations
from binatlas.primitives.columns import parse_numbers, union_by_name
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import materialize
from binatlas.session import run_in_parallel
from binatlas.streaming.base import StreamJob

CLASSIFICATION_DEADLINE = timedelta(hours=168)


class IncrementalMagTable(StreamJob):
    """Incrementally maintains a MAG table equal to `build_mag_table` over all ingested rows.

    Raw coverage is read once and aggregated into contig lengths and read counts per sample and bin.
    New reads in one pooled sample change the abundance of nearly every genome, so the output table
    is fully recomputed from that state after each micro-batch.
    """

    def start(
        self,
        coverage: DataFrame,
        taxonomy: DataFrame,
        assignments: DataFrame,
        summaries: DataFrame,
    ) -> StreamingQuery:
        """Start the query on the `coverage` and `taxonomy` streams; the other inputs are static."""
        self._counts, self._scores = run_in_parallel(
            self.spark,
            lambda: materialize(count_assignments(assignments)),
            lambda: materialize(get_first_scores(summaries)),
        )
        numeric_cols = ["endpos", "numreads"]
        parsed = parse_numbers(
            coverage.select("sample_id", "rname", *numeric_cols), numeric_cols
        )
        return self._start(union_by_name([parsed, taxonomy.select(*TAXONOMY_COLUMNS)]))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        lengths = self._table("lengths", _get_max_contig_lengths)
        reads = self._table("reads", metrics.add_bin_reads)
        classifications = self._table("classifications")
        batch = materialize(batch)
        new_reads = metrics.sum_reads(metrics.get_contig_reads(batch), self._counts)
        run_in_parallel(
            self.spark,
            lambda: lengths.add(batch_id, metrics.get_contig_lengths(batch)),
            lambda: reads.add(batch_id, new_reads),
            lambda: classifications.add(
                batch_id, parse_annotations(batch.filter("user_genome IS NOT NULL"))
            ),
        )
        bin_sizes = metrics.sum_lengths(lengths.read(), self._counts)
        genomes = catalog.compute_genome_metrics(bin_sizes, reads.read(), self._scores)
        mag_table = catalog.filter_complete_mags(
            catalog.annotate_genomes(genomes, classifications.read())
        )
        self._table("mag_table").replace(batch_id, mag_table)

    def read(self) -> DataFrame:
        return self._table("mag_table").read()


class ClassificationLag(StreamJob):
    """Matches each bin scoring event to the bin's next classification by event time."""

    def start(
        self,
        summaries: DataFrame,
        taxonomy: DataFrame,
        deadline: timedelta = CLASSIFICATION_DEADLINE,
    ) -> StreamingQuery:
        """Start the query on both streams. Only classifications within `deadline` are matched."""
        self._deadline_micros = deadline // timedelta(microseconds=1)
        scoring_events = summaries.selectExpr("bin AS mag_id", "written_at", "line_id")
        classifications = taxonomy.selectExpr("user_genome AS mag_id", "written_at")
        return self._start(
            union_by_name([scoring_events, classifications]).filter(
                "mag_id IS NOT NULL"
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the new events, then recompute matches for the affected bins."""
        events = self._table("events", lambda rows: rows.distinct(), bucket_by="mag_id")
        batch = materialize(batch)
        events.add(batch_id, batch)
        affected = join_lookup(
            events.rows_near(batch), batch.select("mag_id").distinct(), ["mag_id"]
        )
        self._table("answers", _get_earliest_classifications).add(
            batch_id, self._answer(affected)
        )

    def read(self, now: str | None = None) -> DataFrame:
        """Return each scoring event with its classification time and lag, or flag it `overdue`.

        If the timestamp `now` is given, unmatched events are overdue only after their deadline.
        """
        is_due = col("due_at") < lit(now).cast("timestamp") if now else lit(True)
        lag = expr("(unix_micros(classified_at) - unix_micros(scored_at)) DIV 1000000")
        return (
            self._table("answers", _get_earliest_classifications)
            .read()
            .withColumn("lag_seconds", lag)
            .withColumn("overdue", col("classified_at").isNull() & is_due)
            .drop("due_at")
        )

    def _answer(self, events: DataFrame) -> DataFrame:
        """As-of join scoring events to classifications using a single descending window.

        This avoids generating candidate pairs and partitions skewed bins by time. Each period is
        as long as the deadline, so a match falls in the scoring event's period or the next one.
        Each classification is therefore replicated into the preceding period.
        """
        is_classification = col("line_id").isNull()
        event_micros = unix_micros("written_at")
        period = event_micros - pmod(event_micros, lit(self._deadline_micros))
        periods = array_compact(
            array(period, when(is_classification, period - self._deadline_micros))
        )
        window = Window.partitionBy("mag_id", "period").orderBy(desc("written_at"))
        return (
            events.withColumn("period", explode(periods))
            .withColumn(
                "next_call",
                F.min(when(is_classification, col("written_at"))).over(window),
            )
            .filter(~is_classification)
            .withColumn(
                "due_at", timestamp_micros(event_micros + self._deadline_micros)
            )
            .selectExpr(
                "line_id",
                "mag_id",
                "written_at AS scored_at",
                "due_at",
                "if(next_call <= due_at, next_call, NULL) AS classified_at",
            )
        )


def _get_max_contig_lengths(rows: DataFrame) -> DataFrame:
    return rows.groupBy("contig").agg(F.max("length").alias("length"))


def _get_earliest_classifications(rows: DataFrame) -> DataFrame:
    group_keys = ["line_id", "mag_id", "scored_at", "due_at"]
    return rows.groupBy(*group_keys).agg(F.min("classified_at").alias("classified_at"))
