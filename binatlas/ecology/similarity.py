"""Near-duplicate sample detection by species set: replicates, swaps or cross-contamination."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    size,
    sort_array,
    transform,
    xxhash64,
)

from binatlas.ecology.profiles import filter_named_taxa
from binatlas.primitives.arrays import make_seeded_rng
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.tiles import find_matching_pairs
from binatlas.scratch import materialize

# Long bands limit false positives: sets with Jaccard index 0.2 collide in one band in 400,000.
HASHES_PER_BAND = 8
# Probability of missing a pair exactly at the threshold. It drops quickly as similarity increases.
LSH_FALSE_NEGATIVE_RATE = 0.001


def find_similar_samples(
    species_profile: DataFrame, min_jaccard: float = 0.8, min_species: int = 5
) -> DataFrame:
    """Find sample pairs, from any study, whose named species have Jaccard index >= `min_jaccard`.

    Identical sets are deduplicated first, so duplicates add no comparisons and are never missed.
    MinHash LSH generates candidate pairs from the distinct sets, and each is verified exactly.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    samples = materialize(
        filter_named_taxa(species_profile)
        .groupBy("sample_id")
        .agg(sort_array(collect_list("taxon")).alias("taxa"))
        .filter(size("taxa") >= min_species)
        .withColumn(
            "set_id", expr("(md5(to_json(taxa)) AS digest, bigint(size(taxa)) AS size)")
        )
    )
    exact_matches = find_matching_pairs(samples, "set_id", "sample_id").selectExpr(
        "a AS sample_a",
        "b AS sample_b",
        "set_id.size AS shared_species",
        "1d AS jaccard",
    )
    near_matches = _find_similar_sets(
        samples.select("set_id", "taxa").distinct(), min_jaccard
    )
    for side in ("a", "b"):
        near_matches = near_matches.join(
            samples.selectExpr(f"set_id AS {side}", f"sample_id AS of_{side}"), side
        )
    ordered_pairs = near_matches.selectExpr(
        "least(of_a, of_b)", "greatest(of_a, of_b)", "shared", "jaccard"
    )
    return exact_matches.union(ordered_pairs)


def _find_similar_sets(species_sets: DataFrame, min_jaccard: float) -> DataFrame:
    band_keys = _compute_band_keys(
        transform("taxa", lambda taxon: xxhash64(taxon)), min_jaccard
    )
    bands = materialize(species_sets.select("set_id", explode(band_keys).alias("band")))
    candidates = (
        find_matching_pairs(bands, "band", "set_id")
        .filter(expr("least(a.size, b.size) / greatest(a.size, b.size)") >= min_jaccard)
        .select("a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        candidates = join_lookup(
            candidates, species_sets.toDF(side, f"taxa_{side}"), [side]
        )
    return (
        candidates.selectExpr(
            "a", "b", "size(array_intersect(taxa_a, taxa_b)) AS shared"
        )
        .withColumn("jaccard", expr("shared / (a.size + b.size - shared)"))
        .filter(col("jaccard") >= min_jaccard)
    )


def _compute_band_keys(hashes: Column, min_jaccard: float) -> Column:
    """Compute one key per MinHash band for each non-empty array of 64-bit hashes."""
    # Lower thresholds use shorter bands, which keeps the number of bands near 40.
    band_size = max(
        n for n in range(1, HASHES_PER_BAND + 1) if n == 1 or min_jaccard**n > 0.15
    )
    num_bands = math.ceil(-math.log(LSH_FALSE_NEGATIVE_RATE) / min_jaccard**band_size)
    multipliers = make_seeded_rng("minhash").integers(
        2**64, size=(num_bands, band_size), dtype=np.uint64
    )

    def hash_bands(hashed_sets: pa.Array) -> pa.Array:
        values = hashed_sets.flatten().to_numpy().view(np.uint64)
        starts = hashed_sets.offsets.to_numpy()[:-1] - hashed_sets.offsets[0].as_py()
        band_keys = np.zeros((len(hashed_sets), num_bands), np.uint64)
        for band, factors in enumerate(multipliers | np.uint64(1)):
            for factor in factors:
                band_keys[:, band] += np.minimum.reduceat(values * factor, starts)
        offsets = np.arange(len(hashed_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, band_keys.ravel().view(np.int64))

    return arrow_udf(hash_bands, "array<bigint>")(hashes)
