"""Tests for bin operators that have no SQL reference and for groups that span several tasks."""

import random
import re
from bisect import bisect_left, bisect_right
from unittest.mock import patch

import numpy as np
import pytest

from binatlas import Tables
from binatlas.operators import recruitment, sketches
from binatlas.operators.assembly import BinDepths
from binatlas.operators.overlaps import select_nonredundant
from binatlas.plans import bins, bins_sql, coverage
from binatlas.plans.coverage_sql import TYPED_COVERAGE_SQL
from tests.brute_force import greedy_selection
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    rows_of,
    run_sql,
    settings,
    count_shuffled_rows,
    table,
)


def test_medians_are_exact_for_bins_that_span_several_bands(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "40"}):
        depths = BinDepths(tables.coverage, tables.assignments)
    assert_matches_sql(depths.summary(), bins_sql.DEPTH_BREADTH_SQL, awkward_dir)
    assert_matches_sql(depths.outliers(), bins_sql.DEPTH_OUTLIERS_SQL, awkward_dir)


def test_median_of_tied_depths_does_not_scan_contig_column(spark):
    rows = [
        ("s", f"c{n}", depth) for n, depth in enumerate([5.0, 2.0, 1.0, 2.0, 2.0, 6.0])
    ]
    coverage_df = table(
        spark, rows, "sample_id string, rname string, meandepth double"
    ).selectExpr(
        "*",
        "2 AS endpos",
        "1 AS covbases",
        "0 AS line_id",
        "timestamp_seconds(0) AS written_at",
    )
    assignments = spark.range(6).selectExpr("'c' || id AS contig", "'b' AS bin")
    summary = BinDepths(coverage_df, assignments).summary()
    read_schemas = re.findall("ReadSchema: (.*)", get_executed_plan(summary))
    assert read_schemas and not any("contig" in schema for schema in read_schemas)
    assert_rows(summary, [("s", "b", 6, 3.0, 2.0, 0.5)])


def test_recruitment_materializes_tiles_instead_of_pairs_for_pooled_samples(spark):
    depths = np.random.default_rng(0).lognormal(size=(1200, 6))
    rows = [
        (f"pool{sample}", f"c{n}", depth)
        for (n, sample), depth in np.ndenumerate(depths)
    ]
    coverage_df = table(
        spark, rows, "sample_id string, rname string, meandepth double"
    ).selectExpr(
        "*",
        "1 AS endpos",
        "1 AS covbases",
        "0 AS line_id",
        "timestamp_seconds(0) AS written_at",
    )
    assignments = spark.range(600).selectExpr("'c' || id AS contig", "'b' || id AS bin")
    row_counts = []
    original_materialize = recruitment.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    with patch.object(recruitment, "materialize", materialize_and_count):
        recruited_df = recruitment.recruit_contigs(
            coverage_df, assignments, block_members=250
        )
    # A 3 x 3 block grid covers all 360,000 pairs with nine tiles of six samples each.
    assert row_counts == [3600] * 4 + [9 * 6]
    correlations = np.corrcoef(np.log1p(depths))[600:, :600]
    matches = np.argwhere(correlations >= 0.95)
    assert_rows(
        recruited_df,
        [(f"c{600 + i}", f"b{j}", 6, correlations[i, j]) for i, j in matches],
    )


def test_contig_shared_by_all_studies_does_not_cause_quadratic_shuffle(spark):
    depths = np.random.default_rng(0).lognormal(size=(300, 6))
    rows = [
        (f"s{study}.{sample}", contig, depth)
        for (study, sample), depth in np.ndenumerate(depths)
        for contig in (f"c{study}", "*")
    ]
    coverage_df = table(
        spark, rows, "sample_id string, rname string, meandepth double"
    ).selectExpr(
        "*",
        "1 AS endpos",
        "1 AS covbases",
        "0 AS line_id",
        "timestamp_seconds(0) AS written_at",
    )
    assignments = spark.range(300).selectExpr("'c' || id AS contig", "'b' || id AS bin")

    def run_recruitment():
        recruited_df = recruitment.recruit_contigs(coverage_df, assignments)
        assert_rows(recruited_df, [("*", f"b{study}", 6, 1.0) for study in range(300)])

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < count_shuffled_rows(spark, run_recruitment) < 25 * len(rows)


def test_selection_matches_greedy_reference(spark, data_dir):
    memberships = rows_of(run_sql(bins_sql.MEMBERSHIPS_SQL, data_dir))
    scores = run_sql(bins_sql.FIRST_BIN_SCORE_SQL, data_dir).select(
        ["mag_id", "bin_score"]
    )
    expected = greedy_selection(memberships, dict(rows_of(scores.drop_null())))
    assert_rows(bins.nonredundant_bin_selection(spark, data_dir), expected)


@pytest.mark.parametrize("chunk_claims", [10_000, 70])
def test_selection_resolves_chains_hubs_and_bins_larger_than_a_chunk(
    spark, chunk_claims
):
    rng = random.Random(0)
    memberships = [
        (f"link{n + step}", f"chain{n:02}") for n in range(90) for step in (0, 1)
    ]
    memberships += [
        (f"own{n}", name) for n in range(100) for name in ("giant", f"small{n}")
    ]
    memberships += [(f"hub{rng.randrange(25)}", f"small{n}") for n in range(100)]
    scores = {
        name: 0.5 if name[0] != "s" else rng.randrange(9) / 10
        for _, name in memberships
    }
    selected_df = select_nonredundant(
        table(spark, memberships, "contig string, bin string"),
        table(spark, scores.items(), "bin string, bin_score double"),
        chunk_claims,
    )
    assert_rows(selected_df, greedy_selection(memberships, scores))


def test_approx_cardinalities_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""
    WITH hits AS (
        SELECT row_number() OVER () AS hit, rname, {bins_sql.STUDY_OR_UNKNOWN} AS study
        FROM ({TYPED_COVERAGE_SQL}) LEFT JOIN sample_registry USING (sample_id)
        WHERE rname IS NOT NULL AND numreads > 0
    )
    SELECT if(study IS NULL, 'all', 'study') AS scope, coalesce(study, '') AS study_id,
           count(DISTINCT hit), count(DISTINCT rname), count(DISTINCT bin)
    FROM hits LEFT JOIN contig_bins ON rname = contig
    GROUP BY ROLLUP (study)
    """
    estimates = sorted(rows_of(coverage.approx_study_cardinalities(spark, data_dir)))
    for approx, exact in zip(
        estimates, sorted(rows_of(run_sql(exact_sql, data_dir))), strict=True
    ):
        assert approx[:3] == exact[:3]
        assert approx[3:] == pytest.approx(exact[3:], rel=0.03)


def test_merged_sketches_match_single_load(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    even_df, odd_df = (
        sketches.study_sketches(
            tables.coverage.filter(cond), tables.assignments, tables.registry
        )
        for cond in ("line_id % 2 = 0", "line_id % 2 = 1")
    )
    expected_df = coverage.approx_study_cardinalities(spark, awkward_dir)
    assert_rows(
        sketches.estimate_cardinalities(even_df.union(odd_df)), rows_of(expected_df)
    )


def test_approx_depth_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
    SELECT sample_id, list_sort(list(meandepth)) FROM ({TYPED_COVERAGE_SQL})
    WHERE sample_id IS NOT NULL AND meandepth > 0 GROUP BY 1
    """
    depths_by_sample = dict(rows_of(run_sql(exact_sql, data_dir)))
    for sample, *stats, p10, p50, p90 in rows_of(
        coverage.approx_depth_quantiles(spark, data_dir)
    ):
        depths = depths_by_sample.pop(sample)
        assert stats == [len(depths), depths[0], depths[-1]] and p10 <= p50 <= p90
        for quantile, value in ((0.1, p10), (0.5, p50), (0.9, p90)):
            ranks = range(
                bisect_left(depths, value) + 1, bisect_right(depths, value) + 1
            )
            assert (
                min(abs(r - quantile * len(depths)) for r in ranks)
                <= 1 + len(depths) / 100
            )
    assert not depths_by_sample
