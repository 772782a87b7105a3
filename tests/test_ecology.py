"""Tests comparing community statistics with brute-force reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from binatlas import Tables
from binatlas.ecology.biomes import compute_differential_abundance
from binatlas.ecology.distances import compute_bray_curtis_distances, run_permanova
from binatlas.ecology.rarefaction import rarefy
from binatlas.ecology.similarity import find_similar_samples
from binatlas.plans import community, community_sql
from binatlas.plans.metrics_sql import READS_PER_BIN_SQL
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    rows_of,
    run_sql,
    settings,
    table,
)

PROFILE_SCHEMA = "sample_id string, taxon string, share double"


def test_differential_abundance_matches_brute_force(spark, data_dir):
    expected = []
    for biome, treated, control in brute_force.arms(data_dir, "biome"):
        genera = [
            name
            for name in treated
            if name and (treated[name].any() or control[name].any())
        ]
        tests = [
            brute_force.mann_whitney(treated[g].values, control[g].values)
            for g in genera
        ]
        q_values = brute_force.benjamini_hochberg([p for _, p in tests])
        sizes = len(treated), len(control)
        expected += [
            (biome, g, *sizes, *test, q) for g, test, q in zip(genera, tests, q_values)
        ]
    assert expected
    assert_rows(community.differential_abundance(spark, data_dir), expected)


def test_identical_samples_show_no_difference(spark):
    arms = zip("abcde", ["treated", "treated", "control", "control", "Treated"])
    registry = table(spark, arms, "sample_id string, arm string").selectExpr(
        "*", "'gut' AS biome", "'study' AS study_id"
    )
    profile = table(spark, [(sample, "G", 1.0) for sample in "abcde"], PROFILE_SCHEMA)
    assert_rows(
        compute_differential_abundance(profile, registry),
        [("gut", "G", 2, 2, 2.0, 1.0, 1.0)],
    )
    assert_rows(run_permanova(profile, registry), [("study", 2, 2, None, None)])


def test_bray_curtis_distances_are_independent_of_block_size(spark, awkward_dir):
    profile = community.rank_profile(spark, awkward_dir)
    tiled_df = compute_bray_curtis_distances(
        profile, Tables(spark, awkward_dir).registry, block_size=3
    )
    assert_matches_sql(tiled_df, community_sql.BRAY_CURTIS_SQL, awkward_dir)


def test_permanova_matches_brute_force_for_single_and_multiple_tiles(spark, data_dir):
    expected = [
        (
            study,
            len(treated),
            len(control),
            *brute_force.permutation_test(treated, control),
        )
        for study, treated, control in brute_force.arms(data_dir, "study_id")
    ]
    profile = community.rank_profile(spark, data_dir)
    registry = Tables(spark, data_dir).registry
    tiled_df = run_permanova(profile, registry, block_size=4)
    for result in map(
        rows_of, [community.treatment_permanova(spark, data_dir), tiled_df]
    ):
        assert_rows([row[:-1] for row in result], [row[:-1] for row in expected])
        assert_rows(result, expected, error=0.05)


def test_centrality_matches_exact_pagerank(spark, sample_dir):
    query = f"SELECT genus_a, genus_b, jaccard FROM ({community_sql.GENUS_COOCCURRENCE_SQL})"
    expected = brute_force.exact_pagerank(
        rows_of(run_sql(f"{query} WHERE lift > 1", sample_dir))
    )
    assert_rows(community.genus_network_centrality(spark, sample_dir), expected)


def test_similar_samples_have_no_false_positives_and_high_recall(spark, data_dir):
    presence = brute_force.build_hellinger_matrix(data_dir, "Species") > 0
    taxa = {
        sample: set(row.index[row])
        for sample, row in presence.iterrows()
        if row.sum() >= 5
    }
    pairs = [
        (a, b, len(taxa[a] & taxa[b]), len(taxa[a] & taxa[b]) / len(taxa[a] | taxa[b]))
        for a, b in combinations(sorted(taxa), 2)
    ]
    expected = Counter(pair for pair in pairs if pair[3] >= 0.8)
    actual = Counter(rows_of(community.similar_sample_pairs(spark, data_dir)))
    assert actual <= expected and actual.total() >= 0.99 * expected.total() > 0
    assert all(missed_pair[3] < 1 for missed_pair in expected - actual)


def test_similarity_threshold_is_inclusive(spark):
    sets = ["012345678", "012345678", "123456789", "23456789xy", "01", "01"]
    rows = [
        (sample, taxon, 0.1)
        for sample, taxa in zip("abcdef", sets)
        for taxon in [*taxa, ""]
    ]
    expected = [("a", "b", 9, 1.0), ("a", "c", 8, 0.8), ("b", "c", 8, 0.8)]
    assert_rows(find_similar_samples(table(spark, rows, PROFILE_SCHEMA)), expected)


def test_rarefaction_follows_hypergeometric_distribution(spark, sample_dir):
    rarefied_df = community.rarefied_abundance(spark, sample_dir)
    eligible_bins_sql = f"""
    SELECT sample_id, mag_id, floor(reads_in_bin)::BIGINT AS bin_reads FROM ({READS_PER_BIN_SQL})
    WHERE bin_reads >= 1 QUALIFY sum(bin_reads) OVER (PARTITION BY sample_id) >= 10000
    """
    assert_matches_sql(rarefied_df.drop("drawn_reads"), eligible_bins_sql, sample_dir)

    pdf = rarefied_df.toPandas()
    assert set(pdf.groupby("sample_id").drawn_reads.sum()) == {10_000}
    assert pdf.drawn_reads.between(0, pdf.bin_reads).all()
    sample_reads = pdf.groupby("sample_id").bin_reads.transform("sum")
    share = pdf.bin_reads / sample_reads
    variance = (
        10_000 * share * (1 - share) * (sample_reads - 10_000) / (sample_reads - 1)
    )
    deviation = pdf.drawn_reads - 10_000 * share
    assert (deviation.abs() <= 6 * np.sqrt(variance) + 3).all()
    assert (deviation**2 / variance)[variance >= 1].mean() == pytest.approx(1, abs=0.1)


def test_rarefaction_depends_on_the_seed_but_not_on_partitioning(spark):
    rows = [("deep", f"bin{number}", 1e11) for number in range(200)] + [
        ("shallow", "a", 99.0)
    ]
    rows += [("exact", "a", 60.9), ("exact", "b", 40.0), ("exact", "c", 0.9)]
    reads_df = table(
        spark, rows, "sample_id string, mag_id string, reads_in_bin double"
    )
    rarefied_rows = sorted(rows_of(rarefy(reads_df, depth=100)))
    assert rarefied_rows[200:] == [("exact", "a", 60, 60), ("exact", "b", 40, 40)]
    assert sorted(rows_of(rarefy(reads_df, depth=100, seed=1))) != rarefied_rows
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(rarefy(reads_df.repartition(5), depth=100), rarefied_rows)
