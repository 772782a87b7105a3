"""Partition pairwise computations into tiles of bounded size.

Group members are hashed into blocks, and a tile is a pair of blocks. Each pair of members is
processed in exactly one tile, so a group of any size can be spread over as many tasks as needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from binatlas.primitives.joins import join_lookup
from binatlas.session import get_parallelism

TILE_COLUMNS = ("_low_block", "_high_block")
BLOCK_COLUMN = "_block"
MEMBERS_PER_BLOCK = 512


def hash_to_block(member_col: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(member_col), num_blocks)


def replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], block_id: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each row to the `num_blocks` tiles containing its block, and repartition by tile.

    Adds `BLOCK_COLUMN` and `TILE_COLUMNS`. The partition count is fixed because adaptive query
    execution sizes partitions by bytes, which is a poor estimate of a tile's compute cost.
    """
    low_col, high_col = TILE_COLUMNS
    paired_block_id = explode(sequence(lit(0), num_blocks - 1))
    return (
        df.select("*", block_id.alias(BLOCK_COLUMN), paired_block_id.alias("_partner"))
        .withColumns(
            {
                low_col: least(BLOCK_COLUMN, "_partner"),
                high_col: greatest(BLOCK_COLUMN, "_partner"),
            }
        )
        .drop("_partner")
        .repartition(get_parallelism(df.sparkSession), *keys, *TILE_COLUMNS)
    )


def find_matching_pairs(
    df: DataFrame, key: str, member_col: str, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return `(key, a, b)` with `a < b` for each pair of distinct members that share a `key`.

    Intended for keys such as fingerprints, where equality is itself evidence of a match.
    """
    df = df.select(key, member_col)
    shared_keys = (
        df.groupBy(key).agg(count("*").alias("_members")).filter("_members > 1")
    )
    num_blocks = ceil(col("_members") / block_size)
    tiled = replicate_to_tiles(
        join_lookup(df, shared_keys, [key]),
        [key],
        hash_to_block(member_col, num_blocks),
        num_blocks,
    )
    left, right = (
        tiled.select(key, *TILE_COLUMNS, struct(BLOCK_COLUMN, member_col).alias(side))
        for side in ("one", "other")
    )
    low_col, high_col = TILE_COLUMNS
    return (
        left.join(right.hint("merge"), [key, *TILE_COLUMNS])
        .filter(
            f"one < other AND ({low_col} = {high_col} OR one.{BLOCK_COLUMN} != other.{BLOCK_COLUMN})"
        )
        .selectExpr(
            key,
            f"least(one.{member_col}, other.{member_col}) AS a",
            f"greatest(one.{member_col}, other.{member_col}) AS b",
        )
    )
