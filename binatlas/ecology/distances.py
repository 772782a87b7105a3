"""Bray-Curtis dissimilarity and PERMANOVA for the samples of each study.

Both require all pairwise comparisons within a study. The distance matrix is partitioned into small
dense tiles, so the work is evenly distributed for a study of any size. PERMANOVA aggregates each
tile locally and never produces a row per pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    first,
    floor,
    lit,
    posexplode,
    struct,
    when,
)

from binatlas.operators.studies import trial_samples
from binatlas.primitives.arrays import encode, make_seeded_rng
from binatlas.primitives.ordering import scan_in_order
from binatlas.primitives.tiles import (
    BLOCK_COLUMN,
    MEMBERS_PER_BLOCK,
    TILE_COLUMNS,
    replicate_to_tiles,
)

# Below this total sum of squares, a study's samples are effectively identical and cannot be tested.
VARIATION_EPSILON = 1e-12
# Permutations within this tolerance of the observed R squared count as ties.
TIE_TOLERANCE = 1e-9


def compute_bray_curtis_distances(
    genus_profile: DataFrame, registry: DataFrame, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Compute pairwise sample distances within each study, from 0 (identical) to 1 (disjoint).

    `genus_profile` is a `build_rank_profile` result. Its unnamed taxon counts as a genus in the
    distance but is excluded from `shared_genera`.
    """
    samples = _get_study_samples(
        genus_profile, registry.select("sample_id", "study_id")
    )
    indexed_samples = scan_in_order(
        samples, ["study_id"], ["sample_id"], {"samples": lit(1)}
    )
    return _group_by_tile(indexed_samples, block_size).applyInArrow(
        _compute_tile_distances,
        "sample_a string, sample_b string, study_id string, distance double, shared_genera bigint",
    )


def run_permanova(
    genus_profile: DataFrame,
    registry: DataFrame,
    permutations: int = 999,
    seed: int = 0,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Test whether treated and control communities differ in each study (Anderson, 2001).

    `r_squared` is the fraction of the Bray-Curtis sum of squares explained by the arms. `p_value`
    is the fraction of label assignments (the observed one plus `permutations` random ones) with
    at least that R squared. A study needs at least two samples in each arm; both values are null
    if all its samples are identical.
    """
    trial_registry = trial_samples(registry).select("sample_id", "study_id", "treated")
    samples = _get_study_samples(genus_profile, trial_registry)
    count_exprs = {"samples": lit(1), "treated": col("treated").cast("int")}
    indexed_samples = scan_in_order(
        samples, ["study_id"], ["sample_id"], count_exprs
    ).filter("treated_total BETWEEN 2 AND samples_total - 2")
    aggregate_tile = partial(
        _compute_sums_of_squares,
        permutations=permutations,
        seed=seed,
        block_size=block_size,
    )
    study_keys = ["study_id", "n_treated", "n_control"]
    r_squared = when(
        F.sum("total") >= VARIATION_EPSILON, 1 - F.sum("within") / F.sum("total")
    )
    observed_r_squared = first("explained").over(
        Window.partitionBy(*study_keys).orderBy("labelling")
    )
    is_at_least_observed = col("explained") >= col("r_squared") - TIE_TOLERANCE
    return (
        _group_by_tile(indexed_samples, block_size)
        .applyInArrow(
            lambda tile: aggregate_tile(tile),
            "study_id string, n_treated bigint, n_control bigint, total double, arms array<double>",
        )
        .select(*study_keys, "total", posexplode("arms").alias("labelling", "within"))
        .groupBy(*study_keys, "labelling")
        .agg(r_squared.alias("explained"))
        .withColumn("r_squared", observed_r_squared)
        .groupBy(*study_keys, "r_squared")
        .agg(avg(is_at_least_observed.cast("double")).alias("p_value"))
    )


def _get_study_samples(genus_profile: DataFrame, registry: DataFrame) -> DataFrame:
    profiles = genus_profile.groupBy("sample_id").agg(
        collect_list(struct("taxon", "share")).alias("profile")
    )
    return profiles.join(registry.filter("study_id IS NOT NULL"), "sample_id")


def _group_by_tile(indexed_samples: DataFrame, block_size: int) -> GroupedData:
    block_id = floor(col("samples_before") / block_size)
    num_blocks = ceil(col("samples_total") / block_size)
    return replicate_to_tiles(
        indexed_samples, ["study_id"], block_id, num_blocks
    ).groupBy("study_id", *TILE_COLUMNS)


class _DistanceTile:
    """A distance matrix tile comparing a left and a right block of samples, sorted by ID."""

    def __init__(self, samples: pa.Table):
        self.samples = samples.sort_by("sample_id")
        self.low, self.high = (self.constant(name) for name in TILE_COLUMNS)
        block_ids = self.samples[BLOCK_COLUMN].to_numpy()
        self.left, self.right = (
            np.flatnonzero(block_ids == block_id) for block_id in (self.low, self.high)
        )
        self.is_pair = self.left[:, None] < self.right

        profiles = self.samples["profile"].combine_chunks()
        taxa, abundances = profiles.flatten().flatten()
        taxon_indices, self.taxa = encode(taxa)
        self.shares = np.zeros((len(self.taxa), len(block_ids)))
        self.shares[taxon_indices, pc.list_parent_indices(profiles)] = abundances

    def constant(self, column_name: str):
        return self.samples[column_name][0].as_py()

    def distances(self) -> np.ndarray:
        """Compute distances as 1 minus the overlap in present taxa, since abundances sum to 1."""
        right_profiles = self.shares[:, self.right].copy()
        overlaps = [
            np.minimum(right_profiles[profile > 0], profile[profile > 0, None]).sum(
                axis=0
            )
            for profile in self.shares.T[self.left]
        ]
        return np.maximum(1 - np.array(overlaps), 0)


def _compute_tile_distances(samples: pa.Table) -> pa.Table:
    tile = _DistanceTile(samples)
    is_named = pc.not_equal(tile.taxa, "").to_numpy(zero_copy_only=False)
    presence = (tile.shares[is_named] > 0).astype(np.float32)
    shared_counts = presence[:, tile.left].T @ presence[:, tile.right]
    i, j = np.nonzero(tile.is_pair)
    return pa.table(
        {
            "sample_a": tile.samples["sample_id"].take(tile.left[i]),
            "sample_b": tile.samples["sample_id"].take(tile.right[j]),
            "study_id": tile.samples["study_id"].take(i),
            "distance": tile.distances()[i, j],
            "shared_genera": shared_counts[i, j].astype(np.int64),
        }
    )


def _compute_sums_of_squares(
    samples: pa.Table, permutations: int, seed: int, block_size: int
) -> pa.Table:
    """Compute a tile's partial sums of squares: total, and within-arm per label assignment."""
    tile = _DistanceTile(samples)
    study_id, num_samples, num_treated = map(
        tile.constant, ("study_id", "samples_total", "treated_total")
    )
    observed_labels = tile.samples["treated"].to_numpy()

    # All tiles of a study must use the same permutations. The study's seed determines the number
    # of treated labels per block, and each block's seed determines their positions in the block.
    block_sizes = np.diff([*range(0, num_samples, block_size), num_samples])
    treated_per_block = make_seeded_rng(seed, study_id).multivariate_hypergeometric(
        block_sizes, num_treated, permutations
    )

    def build_label_matrix(block_id: int, sample_indices: np.ndarray) -> np.ndarray:
        sorted_labels = (
            np.arange(len(sample_indices)) < treated_per_block[:, [block_id]]
        )
        permuted_labels = make_seeded_rng(seed, study_id, block_id).permuted(
            sorted_labels, axis=1
        )
        return np.vstack([observed_labels[sample_indices], permuted_labels]).astype(
            float
        )

    left_labels = build_label_matrix(tile.low, tile.left)
    right_labels = build_label_matrix(tile.high, tile.right)
    squared_distances = tile.distances() ** 2 * tile.is_pair
    ss_to_treated = left_labels @ squared_distances
    ss_treated = (ss_to_treated * right_labels).sum(axis=1)
    ss_control = (
        (squared_distances.sum(axis=0) - ss_to_treated) * (1 - right_labels)
    ).sum(axis=1)
    return pa.table(
        {
            "study_id": [study_id],
            "n_treated": [num_treated],
            "n_control": [num_samples - num_treated],
            "total": [squared_distances.sum() / num_samples],
            "arms": [
                ss_treated / num_treated + ss_control / (num_samples - num_treated)
            ],
        }
    )
