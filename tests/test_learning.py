"""Model tests using brute-force references, held-out rows and synthetic ground truth."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, signum

from binatlas import Tables
from binatlas.learning.association_network import build_association_network
from binatlas.learning.biome_classifier import classify_biomes
from binatlas.learning.coabundance import compare_with_existing_bins, propose_bins
from binatlas.learning.community_types import cluster_community_types
from binatlas.learning.ordination import compute_pca_ordination
from binatlas.learning.score_imputation import MARKER_FEATURES, impute_bin_scores
from binatlas.operators.binning import get_first_summaries
from binatlas.plans import community, models
from tests import brute_force
from tests.helpers import assert_rows, rows_of, settings, count_shuffled_rows, table

PROFILE_SCHEMA = "sample_id string, taxon string, share double"


def collect_by_sample(df):
    return df.toPandas().set_index("sample_id").sort_index()


def test_biome_classifier_fits_on_training_rows_only(spark, data_dir):
    features = brute_force.build_hellinger_matrix(data_dir, "Genus")
    biomes = brute_force.registry(data_dir, features.index).biome
    is_test = features.index.str.endswith(("0", "5"))
    split = np.select([biomes.isna(), is_test], ["unlabeled", "test"], "train")
    centroids = features[split == "train"].groupby(biomes).mean()
    nearest = centroids.index[
        brute_force.squared_distances(features, centroids).argmin(axis=1)
    ]
    result = models.biome_classifier(spark, data_dir).drop("biome")
    assert_rows(result, zip(features.index, split.tolist(), nearest))


def test_biome_classifier_reports_accuracy_and_handles_unseen_genera(spark):
    rows = [
        ("s1", "A", 1.0),
        ("s2", "B", 0.5),
        ("s0", "A", 1.0),
        ("s5", "A", 1.0),
        ("n", "C", 1.0),
    ]
    labels = [("s1", "gut"), ("s2", "soil"), ("s0", "gut"), ("s5", "marine")]
    profile = table(spark, rows, PROFILE_SCHEMA)
    registry = table(spark, labels, "sample_id string, biome string")
    trained = classify_biomes(profile, registry)
    assert (trained.test_rows, trained.score) == (2, 0.5)
    assert collect_by_sample(trained.predictions).predicted_biome["n"] == "soil"
    untrained = classify_biomes(profile, registry.where("sample_id = 's0'"))
    assert collect_by_sample(untrained.predictions).predicted_biome.isna().all()


def test_community_type_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data_dir):
    features = brute_force.build_hellinger_matrix(data_dir, "Genus")
    result = collect_by_sample(models.community_types(spark, data_dir))
    labels = result.community_type
    assert list(result.index) == list(features.index) and set(labels) == set(range(5))
    assert (result.type_samples == labels.map(labels.value_counts())).all()

    distances = brute_force.squared_distances(features, features.groupby(labels).mean())
    assigned_distances = distances[range(len(features)), labels]
    np.testing.assert_allclose(result.squared_distance, assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    best_inertia = min(
        brute_force.kmeans_cost(features.values, 5, seed) for seed in range(10)
    )
    assert result.squared_distance.sum() <= 1.1 * best_inertia


@pytest.mark.parametrize("distinct", [2, 5])
def test_rare_communities_among_duplicates_form_separate_clusters(spark, distinct):
    rows = [
        (f"s{number}", f"G{min(number, distinct - 1)}", 1.0) for number in range(3000)
    ]
    result = collect_by_sample(
        cluster_community_types(table(spark, rows, PROFILE_SCHEMA))
    )
    assert (
        result.community_type.nunique() == distinct
        and result.squared_distance.max() < 1e-9
    )


@pytest.mark.parametrize(
    "data, rank",
    [("sample_dir", "Family"), ("sample_dir", "Species"), ("awkward_dir", "Genus")],
)
def test_ordination_matches_numpy_svd(spark, request, data, rank):
    data_dir = request.getfixturevalue(data)
    features = brute_force.build_hellinger_matrix(data_dir, rank)
    centred = features - features.mean()
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    scores = [
        centred @ axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]
    ]
    variance_ratios = (singular_values**2 / (singular_values**2).sum())[:2].tolist()
    result = compute_pca_ordination(community.rank_profile(spark, data_dir, rank))
    assert_rows(
        result, [(*row, *variance_ratios) for row in zip(features.index, *scores)]
    )


def test_ordination_zeroes_degenerate_axes_and_breaks_sign_ties_by_first_taxon(spark):
    disjoint = table(
        spark, [("a", "F1", 1.0), ("b", "F2", 1.0), ("c", "", 1.0)], PROFILE_SCHEMA
    )
    score = 0.5**0.5
    assert_rows(
        compute_pca_ordination(disjoint),
        [("a", score, 0.0, 1.0, 0.0), ("b", -score, 0.0, 1.0, 0.0)],
    )
    identical = table(spark, [(sample, "F", 0.3) for sample in "abc"], PROFILE_SCHEMA)
    assert_rows(
        compute_pca_ordination(identical),
        [(sample, 0.0, 0.0, 0.0, 0.0) for sample in "abc"],
    )


def test_imputation_rmse_is_no_worse_than_linear_baseline_on_held_out_bins(
    spark, sample_dir
):
    summaries = Tables(spark, sample_dir).summaries
    columns = ["line_id", "bin_score", *MARKER_FEATURES]
    pdf = get_first_summaries(summaries, columns[1:]).toPandas()[columns].dropna()
    features = pdf[list(MARKER_FEATURES)].assign(intercept=1)
    is_test = pdf.line_id % 5 == 0
    coefficients = np.linalg.lstsq(features[~is_test], pdf.bin_score[~is_test])[0]
    baseline_rmse = np.sqrt(
        ((features @ coefficients - pdf.bin_score)[is_test] ** 2).mean()
    )

    trained = impute_bin_scores(summaries)
    assert trained.test_rows == is_test.sum() and trained.score <= baseline_rmse
    corrupted_df = summaries.withColumn(
        "bin_score", expr("if(line_id % 5 = 0, '-9', bin_score)")
    )
    before, after = (
        result.predictions.select("mag_id", "predicted_score")
        for result in (trained, impute_bin_scores(corrupted_df))
    )
    assert_rows(after, rows_of(before))


def test_imputed_scores_are_finite_on_edge_cases_and_null_without_training(
    spark, awkward_dir
):
    predicted = (
        models.bin_score_imputation(spark, awkward_dir).toPandas().predicted_score
    )
    assert np.isfinite(predicted).all()
    untrained = impute_bin_scores(
        Tables(spark, awkward_dir).summaries.where("line_id % 5 = 0")
    )
    assert set(rows_of(untrained.predictions.select("predicted_score"))) == {(None,)}


def test_binning_recovers_synthetic_genomes_from_depth_alone(spark):
    rng = np.random.default_rng(0)
    depths = rng.lognormal(2.5, 1.2, size=(12, 8))
    rows = [
        (f"s{sample}", f"g{genome}.{contig}", str(depth * rng.lognormal(0, 0.05)))
        for (genome, sample), depth in np.ndenumerate(depths)
        for contig in range(6)
        if rng.random() > 0.02
    ]
    rows += [
        (f"s{sample}", name, "0") for sample in range(8) for name in ("silent", "mute")
    ]
    rows += [
        ("s0", "once", "5"),
        ("s0", "unusable", "NaN"),
        (None, "g0.0", "1"),
        ("s0", None, "1"),
    ]
    coverage = table(
        spark, rows, "sample_id string, rname string, meandepth string"
    ).selectExpr("*", "0 AS line_id", "timestamp_seconds(0) AS written_at")
    memberships = [
        (f"g{genome}.{n}", f"bin{genome}") for genome in range(12) for n in range(1, 9)
    ]
    assignments = table(spark, memberships, "contig string, bin string")
    expected = [
        (
            f"g{genome}.{contig}",
            f"g{genome}.0",
            6,
            f"bin{genome}",
            5 / 6,
            5 / 8,
            contig > 0,
        )
        for genome in range(12)
        for contig in range(6)
    ]
    singletons = [
        (name, name, 1, None, None, None, False) for name in ("silent", "mute", "once")
    ]
    assert_rows(
        compare_with_existing_bins(propose_bins(coverage), assignments),
        expected + singletons,
    )


def test_binning_does_not_replicate_coverage_rows_per_grid_or_pair(spark):
    depths = np.random.default_rng(0).lognormal(2.5, 1.2, size=(3, 300))
    rows = [
        (genome, f"s{sample}", depth)
        for (genome, sample), depth in np.ndenumerate(depths)
    ]
    # At this sample count a block holds 256 contigs, so each genome spans multiple blocks.
    coverage = (
        table(spark, rows, "genome long, sample_id string, meandepth double")
        .selectExpr("*", "explode(sequence(0, 299)) AS n")
        .selectExpr(
            "*",
            "genome || '.' || n rname",
            "0 line_id",
            "timestamp_seconds(0) written_at",
        )
    )
    expected = [
        (f"{genome}.{n}", f"{genome}.0", 300) for genome in range(3) for n in range(300)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled = count_shuffled_rows(
            spark, lambda: assert_rows(propose_bins(coverage), expected)
        )
    assert 0 < shuffled < 1.5 * coverage.count()


def test_binning_cleans_up_intermediate_checkpoints(spark):
    rows = [
        (f"s{sample}", contig, sample + 1.0) for sample in range(5) for contig in "ab"
    ]
    coverage = table(
        spark, rows, "sample_id string, rname string, meandepth double"
    ).selectExpr("*", "0 AS line_id", "timestamp_seconds(0) AS written_at")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    assert_rows(propose_bins(coverage), [("a", "a", 2), ("b", "a", 2)])
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1


def test_proposed_bins_mostly_match_existing_bins(spark, sample_dir):
    contigs = models.coabundance_binning(spark, sample_dir).toPandas()
    clustered = contigs[contigs.proposed_contigs > 1]
    assert contigs.contig.is_unique and len(clustered) > 0.8 * len(contigs)
    assert clustered.purity.mean() > 0.75 and clustered.recovery.mean() > 0.75


def test_network_keeps_direct_edges_and_excludes_indirect_or_confounded_edges(spark):
    rng = np.random.default_rng(0)
    log_counts = pd.DataFrame(
        rng.normal(size=(600, 40)), columns=[f"G{n:02}" for n in range(40)]
    )
    log_counts["G01"] += log_counts["G00"]
    log_counts["G02"] -= log_counts["G01"]
    log_counts.loc[::2, ["G10", "G11"]] += 3
    log_counts.loc[::3, ["G20", "G21"]] += 3
    shares = np.exp(log_counts).div(np.exp(log_counts).sum(axis=1), axis=0).stack()
    rows = [(str(sample), genus, share) for (sample, genus), share in shares.items()]
    registry = spark.range(600).selectExpr(
        "string(id) AS sample_id",
        "string(id % 2) AS biome",
        "string(nullif(id % 3, 0)) study_id",
    )
    network = build_association_network(
        table(spark, [*rows, ("0", "rare", 0.1)], PROFILE_SCHEMA), registry
    )
    signs = network.select("genus_a", "genus_b", signum("partial_correlation"))
    assert_rows(signs, [("G00", "G01", 1.0), ("G01", "G02", -1.0)])


def test_network_is_sparse_for_realistic_studies(spark, sample_dir):
    edges = models.genus_association_network(spark, sample_dir).toPandas()
    assert 0 < len(edges) < 3 * len({*edges.genus_a, *edges.genus_b})
    assert (edges.genus_a < edges.genus_b).all() and edges.partial_correlation.between(
        -1, 1
    ).all()


def test_network_includes_rare_genera(spark):
    shares = np.random.default_rng(0).lognormal(-4, 0.1, size=(300, 30))
    rows = [
        (str(sample), f"G{genus}", share)
        for (sample, genus), share in np.ndenumerate(shares)
    ]
    rows += [
        (str(sample), genus, 0.1)
        for sample in range(8)
        for genus in ("host", "parasite")
    ]
    registry = table(spark, [], "sample_id string, biome string, study_id string")
    network = build_association_network(
        table(spark, rows, PROFILE_SCHEMA), registry, penalty=0.3
    )
    assert ("host", "parasite") in rows_of(network.select("genus_a", "genus_b"))
