"""Suggest bins for unassigned contigs by correlating their depth profiles across samples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, row_number, struct, xxhash64

from binatlas.operators.assembly import BinDepths
from binatlas.primitives.arrays import encode
from binatlas.primitives.joins import join_lookup, with_group_aggregates
from binatlas.primitives.tiles import MEMBERS_PER_BLOCK, hash_to_block
from binatlas.scratch import Scope, materialize
from binatlas.session import run_in_parallel, get_parallelism

# When sizing blocks, this many samples in a profile count as one additional member.
SAMPLES_PER_MEMBER = 2000
_PAIR_CELLS = 1_000_000
_TILE_KEYS = ("contig_block", "bin_block")
_RESULT_SCHEMA = (
    "contig string, mag_id string, shared_samples bigint, correlation double"
)


def recruit_contigs(
    coverage: DataFrame,
    assignments: DataFrame,
    min_samples: int = 5,
    min_correlation: float = 0.95,
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return (unassigned contig, bin) pairs whose log depths correlate across shared samples.

    Pooled samples are mapped against every contig and bin, so the cross join must never be
    materialised. Both sides are hashed into blocks. Each tile (a pair of blocks) is correlated by
    matrix multiplication and emits only qualifying pairs.

    A pair with `min_samples` shared samples must share one outside its contig block's top
    `min_samples - 1` samples by bin count, so only blocks that share such a sample form a tile
    (prefix filtering).
    """
    spark = coverage.sparkSession
    with Scope(spark) as scope:
        depths = BinDepths(coverage, assignments, keep_unassigned=True)
        bins, contigs = run_in_parallel(
            spark,
            lambda: materialize(
                _build_log_depth_profiles(depths.summary(), "mag_id", "median_depth")
            ),
            lambda: materialize(
                _build_log_depth_profiles(depths.unassigned, "contig", "meandepth")
            ),
        )
        bin_counts = bins.groupBy("sample_id").agg(count("*").alias("sample_bins"))
        blocked_contigs, blocked_bins = run_in_parallel(
            spark,
            lambda: _assign_blocks(contigs, bin_counts, _TILE_KEYS[0], block_members),
            lambda: _assign_blocks(bins, bin_counts, _TILE_KEYS[1], block_members),
        )
        shared_samples = materialize(
            _find_shared_samples(blocked_contigs, blocked_bins, bin_counts, min_samples)
        )
        left, right = (
            profiles.join(shared_samples, [block_col, "sample_id"])
            .repartition(get_parallelism(spark), *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            for profiles, block_col in zip((blocked_contigs, blocked_bins), _TILE_KEYS)
        )

        def correlate(contigs: pa.Table, bins: pa.Table) -> pa.Table:
            return _correlate_tile(contigs, bins, min_samples, min_correlation)

        return scope.keep(left.cogroup(right).applyInArrow(correlate, _RESULT_SCHEMA))


def _build_log_depth_profiles(
    depths: DataFrame, member_col: str, depth: str
) -> DataFrame:
    return depths.selectExpr(
        "sample_id", f"{member_col} AS member", f"log1p({depth}) AS level"
    )


def _assign_blocks(
    profiles: DataFrame, bin_counts: DataFrame, name: str, block_members: int
) -> DataFrame:
    """Add block ID column `name`, grouping members by their sample with the fewest bins.

    Members from one study have that sample in common, so they are co-located in the same blocks.
    """
    with_bin_counts = join_lookup(profiles, bin_counts, ["sample_id"])
    members = with_bin_counts.groupBy("member").agg(
        F.min(struct("sample_bins", "sample_id"))["sample_id"].alias("home"),
        (count("*") + SAMPLES_PER_MEMBER).alias("room"),
    )
    num_blocks = ceil(F.sum("room") / (block_members * SAMPLES_PER_MEMBER))
    member_blocks = with_group_aggregates(members, ["home"], blocks=num_blocks).select(
        "member", xxhash64("home", hash_to_block("member", col("blocks"))).alias(name)
    )
    return materialize(join_lookup(profiles, member_blocks, ["member"]))


def _find_shared_samples(
    contigs: DataFrame, bins: DataFrame, bin_counts: DataFrame, min_samples: int
) -> DataFrame:
    """Return `(contig_block, bin_block, sample_id)` for each sample in both blocks of a tile.

    Only the few samples with the most bins are probed for each tile. Probing all of them would be
    quadratic in the sample count of a contig that occurs across studies.
    """
    block_samples = contigs.select("contig_block", "sample_id").distinct()
    contig_samples = join_lookup(block_samples, bin_counts, ["sample_id"])
    bin_samples = bins.select("bin_block", "sample_id").distinct()
    rank_window = Window.partitionBy("contig_block").orderBy(
        desc("sample_bins"), "sample_id"
    )
    ranked = contig_samples.withColumn("place", row_number().over(rank_window))
    top_samples = ranked.filter(col("place") < min_samples).select(
        "contig_block", "sample_id"
    )
    prefix_matches = (
        contig_samples.join(top_samples, ["contig_block", "sample_id"], "left_anti")
        .join(bin_samples, "sample_id")
        .select(*_TILE_KEYS, "sample_id")
    )
    return prefix_matches.unionByName(
        prefix_matches.select(*_TILE_KEYS)
        .distinct()
        .join(top_samples, "contig_block")
        .join(bin_samples, ["bin_block", "sample_id"])
    )


def _correlate_tile(
    contigs: pa.Table, bins: pa.Table, min_samples: int, least: float
) -> pa.Table:
    """Prefilter pairs by matrix products, then compute exact correlations near or above `least`."""
    (contig_names, x, mask_x), (bin_names, y, mask_y) = _to_dense_matrix(
        contigs
    ), _to_dense_matrix(bins)
    num_shared = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    scaled_sq_x = num_shared * (x**2 @ mask_y.T)
    scaled_sq_y = num_shared * (mask_x @ y.T**2)
    scaled_var_x = scaled_sq_x - sum_x**2
    scaled_var_y = scaled_sq_y - sum_y**2
    scaled_cov = num_shared * (x @ y.T) - sum_x * sum_y
    is_candidate = scaled_cov >= (least - 1e-4) * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )
    has_precision_loss = (scaled_var_x < 1e-8 * scaled_sq_x) | (
        scaled_var_y < 1e-8 * scaled_sq_y
    )
    has_depth = scaled_sq_x * scaled_sq_y > 0
    i, j = np.nonzero(
        (num_shared >= min_samples) & has_depth & (is_candidate | has_precision_loss)
    )

    batches = np.array_split(np.arange(len(i)), len(i) * x.shape[1] // _PAIR_CELLS + 1)
    correlations = np.concatenate(
        [_pearson(x[i[b]], y[j[b]], mask_x[i[b]] * mask_y[j[b]]) for b in batches]
    )
    columns = (
        contig_names.take(i),
        bin_names.take(j),
        num_shared[i, j].astype(np.int64),
        correlations,
    )
    column_names = ["contig", "mag_id", "shared_samples", "correlation"]
    return pa.table(list(columns), column_names).filter(correlations >= least)


def _to_dense_matrix(profiles: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return member names, a member-by-sample log depth matrix, and a mask (1 where measured)."""
    (row_idx, names), (col_idx, samples) = encode(profiles["member"]), encode(
        profiles["sample_id"]
    )
    log_depths, mask = np.zeros((2, len(names), len(samples)))
    log_depths[row_idx, col_idx], mask[row_idx, col_idx] = (
        profiles["level"].to_numpy(),
        1,
    )
    return names, log_depths, mask


def _pearson(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return row-wise Pearson correlation where `mask` is 1; NaN if either row is constant there."""

    def mean_centre(values: np.ndarray) -> np.ndarray:
        # Shift by an observed value first so that a constant row becomes exactly 0.
        values = (
            values - np.take_along_axis(values, mask.argmax(1)[:, None], 1)
        ) * mask
        return values - values.sum(1, keepdims=True) / mask.sum(1, keepdims=True) * mask

    x, y = mean_centre(x), mean_centre(y)
    with np.errstate(invalid="ignore", divide="ignore"):
        return (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
