"""De novo binning of contigs by co-abundance across samples.

Contigs from the same genome have similar depths in each sample. Grid hashing finds them without an
all-pairs comparison: each of several grids buckets a contig's log depths in a few of its samples,
and contigs in the same cell are compared with that cell's leader over all shared samples. Similar
contigs are linked, and each connected component is a proposed bin. The cost is linear in the size
of the coverage table, even when a skewed cell holds most contigs.

Each contig's depth profile is shuffled as one row, at 16 bytes per sample. Cells and candidate
pairs hold only IDs, so measurements are not duplicated per grid or per pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from binatlas.operators.binning import get_distinct_memberships
from binatlas.operators.coverage import latest_coverage
from binatlas.primitives.arrays import encode
from binatlas.primitives.components import (
    find_connected_components,
    label_local_components,
)
from binatlas.primitives.joins import join_lookup, with_group_aggregates
from binatlas.primitives.picking import get_first_row_per_key
from binatlas.scratch import Scope, materialize

# Grid cell width in log depth, roughly a factor of two in depth.
GRID_CELL_WIDTH = 0.7
# A block holds at most 2^17 depth values, or a single contig. Each contig counts as at least 2^5.
_BLOCK_BITS, _LEAST_WIDTH_BITS = 17, 5
_LINK_SCHEMA = "id long, contig string, hub string"


def propose_bins(
    coverage: DataFrame,
    max_dissimilarity: float = 0.06,
    min_samples: int = 4,
    num_grids: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return `(contig, proposed_bin, proposed_contigs)` for every contig with a valid depth.

    Two contigs are similar if the Bray-Curtis dissimilarity of their log depths is at most
    `max_dissimilarity`. Each grid uses `min_samples` samples, so contigs with fewer samples remain
    singletons, as do contigs without reads. A proposed bin is named after its first contig.
    """

    def link_block(pairs: pa.Table, profiles: pa.Table) -> pa.Table:
        return _link_contigs_in_block(pairs, profiles, max_dissimilarity, min_samples)

    with Scope(coverage.sparkSession) as scope:
        blocked_profiles = _assign_blocks(_build_depth_profiles(coverage, seed))
        profiles = materialize(
            _assign_grid_cells(blocked_profiles, min_samples, num_grids)
        )
        links = materialize(
            _link_to_leaders(profiles, profiles, "cells", profiles, link_block)
        )

        # A contig with missing measurements rarely selects the same samples as the rest of its
        # genome. Retry unlinked contigs in coarser cells, using linked contigs as leaders.
        linked_ids = links.select("id").distinct()
        unlinked, linked = (
            profiles.join(linked_ids, "id", how) for how in ("left_anti", "left_semi")
        )
        links = links.union(
            _link_to_leaders(unlinked, linked, "coarse_cells", profiles, link_block)
        )

        all_contigs = profiles.selectExpr("contig", "string(NULL) AS hub")
        components = find_connected_components(
            links.drop("id").union(all_contigs), "contig", "hub"
        ).selectExpr(
            "contig", "group_id AS proposed_bin", "group_members AS proposed_contigs"
        )
        return scope.keep(components)


def compare_with_existing_bins(
    proposed: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Match each bin from `propose_bins` to the existing bin with the largest contig overlap.

    `purity` is the overlap as a fraction of the proposed bin, and `recovery` as a fraction of
    `matched_bin`. `in_matched_bin` is false for contigs the proposal would reassign or newly bin.
    """
    memberships = materialize(get_distinct_memberships(assignments))
    with_bin_sizes = with_group_aggregates(
        memberships, ["mag_id"], bin_contigs=count("*")
    )
    overlaps = (
        join_lookup(with_bin_sizes, proposed, ["contig"])
        .groupBy("proposed_bin", col("mag_id").alias("matched_bin"), "bin_contigs")
        .agg(count("*").alias("shared"))
    )
    best_matches = get_first_row_per_key(
        overlaps, ["proposed_bin"], [-col("shared"), "bin_contigs", "matched_bin"]
    )
    membership_flags = memberships.selectExpr(
        "contig", "mag_id AS matched_bin", "true AS known"
    )
    return (
        join_lookup(proposed, best_matches, ["proposed_bin"], "left")
        .join(membership_flags, ["contig", "matched_bin"], "left")
        .selectExpr(
            *proposed.columns,
            "matched_bin",
            "shared / proposed_contigs AS purity",
            "shared / bin_contigs AS recovery",
            "known IS NOT NULL AS in_matched_bin",
        )
    )


def _build_depth_profiles(coverage: DataFrame, seed: int) -> DataFrame:
    """Return `(contig, samples, levels)` with sorted 64-bit sample hashes and their log depths."""
    entry = struct(
        xxhash64(lit(seed), "sample_id").alias("sample"),
        log1p("meandepth").alias("level"),
    )
    return (
        latest_coverage(coverage, ["meandepth"], by_contig=True)
        .filter("meandepth >= 0")
        .groupBy("rname")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            "rname AS contig", "entries.sample AS samples", "entries.level AS levels"
        )
    )


def _assign_blocks(profiles: DataFrame) -> DataFrame:
    """Add `id` and `block` columns, which are non-deterministic until the result is materialized.

    Contigs with the same samples are co-located, so a block contains most of its own leaders.
    """
    width_bits = greatest(
        ceil(log2(size("samples"))).cast("int"), lit(_LEAST_WIDTH_BITS)
    )
    block = expr(f"shiftright(id, greatest({_BLOCK_BITS} - width, 0)) * 32 + width")
    return (
        profiles.withColumn("home", xxhash64(F.slice("samples", 1, 2)))
        .hint("rebalance", "home")
        .withColumn("width", width_bits)
        .sortWithinPartitions("width", "samples")
        .withColumn("id", monotonically_increasing_id())
        .select("id", block.alias("block"), *profiles.columns)
    )


def _assign_grid_cells(
    profiles: DataFrame, samples_per_grid: int, num_grids: int
) -> DataFrame:
    """Add `cells` and `coarse_cells` arrays with one cell hash per grid.

    Each grid selects from a contig's samples by hash, so contigs measured in the same samples get
    the same selection. Coarse cells use half of the selected samples. Both columns are null for
    contigs with too few samples.
    """

    def build_signature(grid: Column) -> Column:
        def quantize_depth(sample: Column, log_depth: Column) -> Column:
            sample_hash = xxhash64(grid, sample)
            bucket = floor(
                log_depth / GRID_CELL_WIDTH + pmod(sample_hash, lit(1000)) / 1000
            )
            return struct(sample_hash.alias("draw"), bucket.alias("step"))

        return F.slice(
            sort_array(zip_with("samples", "levels", quantize_depth)),
            1,
            samples_per_grid,
        )

    signatures = transform(sequence(lit(1), lit(num_grids)), build_signature)
    has_enough_samples = size("samples") >= samples_per_grid
    coarse_length = (samples_per_grid + 1) // 2
    return profiles.withColumn("choices", when(has_enough_samples, signatures)).select(
        *profiles.columns,
        transform("choices", lambda x: xxhash64(x)).alias("cells"),
        transform("choices", lambda x: xxhash64(F.slice(x, 1, coarse_length))).alias(
            "coarse_cells"
        ),
    )


def _link_to_leaders(
    query_profiles: DataFrame,
    leader_candidates: DataFrame,
    cells_col: str,
    profiles: DataFrame,
    link_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Pair each query contig with the leader of each of its cells and apply `link_fn` per block.

    Leaders are chosen pseudo-randomly from `leader_candidates`. Each block receives a required
    profile only once, regardless of how many pairs reference it.
    """
    cell = explode(cells_col).alias("cell")
    leaders = (
        leader_candidates.select("id", "contig", cell)
        .groupBy("cell")
        .agg(min_by("id", xxhash64("cell", "contig")).alias("leader"))
    )
    pairs = materialize(
        join_lookup(query_profiles.select("block", "id", cell), leaders, ["cell"])
        .filter("id != leader")
        .select("block", "id", "leader")
        .repartition("block")
        .distinct()
        .sortWithinPartitions("id", "leader")
    )
    required_ids = pairs.select(
        "block", explode(array("id", "leader")).alias("id")
    ).distinct()
    required_profiles = join_lookup(
        required_ids, profiles.select("id", "contig", "samples", "levels"), ["id"]
    )
    profiles_by_block = required_profiles.withColumnRenamed(
        "block", "wanted_by"
    ).groupBy("wanted_by")
    return (
        pairs.groupBy("block")
        .cogroup(profiles_by_block)
        .applyInArrow(link_fn, _LINK_SCHEMA)
    )


def _link_contigs_in_block(
    pairs: pa.Table, profiles: pa.Table, max_dissimilarity: float, min_samples: int
) -> pa.Table:
    """Return the distinct contigs in similar pairs, with one `hub` per connected component."""
    left, right = (
        pc.index_in(pairs[column], profiles["id"]).to_numpy()
        for column in ("id", "leader")
    )
    dissimilarity, shared_counts = _compute_bray_curtis(profiles, left, right)
    is_similar = (dissimilarity <= max_dissimilarity) & (shared_counts >= min_samples)
    left, right = left[is_similar], right[is_similar]
    linked_idx = np.union1d(left, right)
    component_labels = label_local_components(left, right, len(profiles))
    links = profiles.select(["id", "contig"]).take(linked_idx)
    return links.append_column(
        "hub", profiles["contig"].take(component_labels[linked_idx])
    )


def _compute_bray_curtis(
    profiles: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's Bray-Curtis dissimilarity over shared samples and its shared sample count.

    `left` and `right` are row indices into `profiles`.
    """
    sizes = pc.list_value_length(profiles["samples"]).to_numpy().astype(np.int64)
    sample_idx, samples = encode(pc.list_flatten(profiles["samples"]))
    log_depths = pc.list_flatten(profiles["levels"]).to_numpy()
    keys = np.repeat(np.arange(len(sizes)), sizes) * len(samples) + sample_idx

    pair_idx = np.repeat(np.arange(len(left)), sizes[left])
    left_pos = (
        np.arange(len(pair_idx))
        + (np.cumsum(sizes)[left] - np.cumsum(sizes[left]))[pair_idx]
    )
    lookup_keys = right.astype(np.int64)[pair_idx] * len(samples) + sample_idx[left_pos]
    right_pos = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    is_shared = keys[right_pos] == lookup_keys
    pair_idx, x, y = (
        pair_idx[is_shared],
        log_depths[left_pos[is_shared]],
        log_depths[right_pos[is_shared]],
    )
    abs_diff_sums, totals, shared_counts = (
        np.bincount(pair_idx, w, len(left)) for w in (np.abs(x - y), x + y, None)
    )
    with np.errstate(invalid="ignore"):
        return abs_diff_sums / totals, shared_counts
