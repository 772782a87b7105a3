"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix `A`, `A @ A.T` contains all intersection sizes.
Identical sets are deduplicated, and size bounds prune rows that cannot reach the threshold. The
remaining rows are partitioned into blocks of bounded size, co-locating similar rows. Each row is
multiplied with its own block and with each block that passes the prefix and size filters. Pairs
exist only as counters within a tile, which emits at most one row per document. When only connected
components are needed, rows that are already connected are not multiplied again.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from binatlas.llm.blocks import release_shuffles
from binatlas.llm.shingles import Incidence
from binatlas.llm.sparse_product import SparseBlock, count_overlaps
from binatlas.llm.tables import IdSet, deduplicate_by_id, select_texts
from binatlas.primitives.components import find_component_roots, label_local_components
from binatlas.primitives.joins import join_lookup, with_group_aggregates
from binatlas.scratch import Scope, materialize

# Each row uses `1 + shingle count / _SHINGLES_PER_ROW_SLOT` slots of its block's capacity.
_SHINGLES_PER_ROW_SLOT = 500


def jaccard_join(
    documents: DataFrame,
    ngram: int = 5,
    threshold: float = 0.75,
    block_rows: int = 1000,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A shingle set contains the 64-bit
    hashes of the distinct word n-grams; a text with fewer than `ngram` words is a single shingle.
    `block_rows` controls task size and does not affect the result.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum ID in its
    connected component) and `n_links` (the number of other documents it links to, including exact
    duplicates). Null and blank texts have an empty set and no links. Rows with a null ID are
    dropped, duplicate IDs are resolved by keeping the maximum text value, and other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """
    return _join(documents, ngram, threshold, block_rows, _count_links)


def find_jaccard_groups(
    documents: DataFrame,
    ngram: int = 5,
    threshold: float = 0.75,
    block_rows: int = 1000,
) -> DataFrame:
    """Return the same result as `jaccard_join`, including edge cases, but without `n_links`.

    Counting links is quadratic in the size of a near-duplicate group, whereas connecting the group
    takes only about two tiles per block.
    """
    return _join(documents, ngram, threshold, block_rows, _find_spanning_links).drop(
        "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, ngram: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, preserving all columns.

    Null and blank texts are all kept. Rows are deduplicated by ID, and null IDs are dropped.
    """
    documents = deduplicate_by_id(documents)
    groups = find_jaccard_groups(documents, ngram, threshold)
    return IdSet.of(
        groups.filter("doc_id != component_id").select("doc_id")
    ).remove_from(documents)


def _join(
    documents: DataFrame,
    ngram: int,
    threshold: float,
    block_rows: int,
    link_fn: Callable[[DataFrame, Fraction, int], DataFrame],
) -> DataFrame:
    """Run the Jaccard self-join with the given linking strategy.

    `link_fn` maps matrix rows to their component's minimum ID (`smallest`) and their link count
    (`links`, null if not computed).
    """
    if not 0 < threshold <= 1 or ngram < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle must have a word"
        )
    spark = documents.sparkSession
    bound = Fraction(threshold).limit_denominator(1_000_000)
    with Scope(spark) as scope:
        incidence = Incidence.of(deduplicate_by_id(select_texts(documents)), ngram)
        distinct_sets = materialize(
            incidence.sets.filter("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        rows = materialize(incidence.linkable_rows(distinct_sets, bound))
        release_shuffles(spark)

        set_components = distinct_sets.join(
            link_fn(rows, bound, block_rows), "doc_id", "left"
        ).selectExpr(
            "fingerprint",
            "coalesce(smallest, doc_id) AS component_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        return scope.keep(
            join_lookup(
                incidence.sets, set_components, ["fingerprint"], "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def _count_links(rows: DataFrame, bound: Fraction, block_rows: int) -> DataFrame:
    """Count each row's links and label the connected components.

    Rows only probe higher-ranked blocks, so each cross-block link is found exactly once.
    """
    blocked_rows = materialize(_assign_blocks(rows, block_rows))
    prefixes = _explode_prefixes(blocked_rows.withColumn("rank", col("block")))
    tiles = _assign_tiles(
        rows,
        blocked_rows,
        _find_candidate_blocks(prefixes, prefixes, bound),
        block_rows,
    )
    matches = materialize(_multiply(tiles, bound))
    link_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return _label_components(matches).join(link_counts, "doc_id")


def _find_spanning_links(
    rows: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Compute the same components as `_count_links` in two passes, without finding every link.

    The first pass compares each row with its own block and the highest-ranked block that shares a
    prefix shingle. Most rows of a large group probe the same block and so merge into one component.
    The second pass searches exhaustively for links between components. Smaller components probe
    larger ones, so the largest component containing a shingle is excluded from the probe side of
    the join for that shingle.
    """
    blocked_rows = materialize(_assign_blocks(rows, block_rows))
    initial_candidates = (
        with_group_aggregates(
            _explode_prefixes(blocked_rows), ["shingle"], leader=F.max("block")
        )
        .filter("leader > block")
        .groupBy("doc_id", "places")
        .agg(F.max("leader").alias("block"))
    )
    initial_matches = materialize(
        _multiply(
            _assign_tiles(rows, blocked_rows, initial_candidates, block_rows), bound
        )
    )
    release_shuffles(rows.sparkSession)

    ranked_rows = materialize(
        blocked_rows.join(_label_components(initial_matches), "doc_id", "left")
        .withColumn("part", coalesce("smallest", "doc_id"))
        .withColumn("rank", _rank_by_size(coalesce("members", lit(1)), col("part")))
    )
    prefixes = _explode_prefixes(ranked_rows)
    components = ranked_rows.select("doc_id", "part")
    probe_prefixes = with_group_aggregates(
        prefixes, ["shingle"], top=F.max("rank")
    ).filter("rank < top")
    tiles = _assign_tiles(
        rows,
        blocked_rows,
        _find_candidate_blocks(probe_prefixes, prefixes, bound),
        block_rows,
        only_visited=True,
    )
    # Replace document IDs with component IDs so that this pass only has to merge components.
    component_tiles = tiles.join(components, "doc_id").withColumn("doc_id", col("part"))
    merged_components = _label_components(
        _multiply(component_tiles, bound)
    ).withColumnRenamed("doc_id", "part")
    return join_lookup(components, merged_components, ["part"], "left").selectExpr(
        "doc_id", "coalesce(smallest, part) AS smallest", "CAST(NULL AS long) AS links"
    )


def _label_components(matches: DataFrame) -> DataFrame:
    """Label each matched `doc_id` with its component's minimum ID (`smallest`) and size (`members`)."""
    roots = find_component_roots(matches.selectExpr("doc_id AS a", "hub AS b"))
    labelled_nodes = with_group_aggregates(
        roots, ["root"], smallest=F.min("node"), members=count("*")
    )
    return labelled_nodes.selectExpr("node AS doc_id", "smallest", "members")


def _assign_tiles(
    rows: DataFrame,
    blocked_rows: DataFrame,
    candidate_blocks: DataFrame,
    block_rows: int,
    only_visited: bool = False,
) -> DataFrame:
    """Assign `rows` to `(block, chunk)` tiles: a block's own rows plus one chunk of probe rows."""
    candidate_blocks = materialize(candidate_blocks)
    chunk_counts = candidate_blocks.groupBy("block").agg(
        ceil(F.sum("places") / block_rows).cast("long").alias("chunks")
    )
    probe_rows = join_lookup(candidate_blocks, chunk_counts, ["block"]).selectExpr(
        "doc_id",
        "block",
        "pmod(xxhash64(doc_id, block), chunks) AS chunk",
        "false AS is_resident",
    )
    build_rows = (
        join_lookup(
            blocked_rows, chunk_counts, ["block"], "inner" if only_visited else "left"
        )
        .filter("neighbours > 1 OR chunks IS NOT NULL")
        .selectExpr(
            "doc_id", "block", "explode(sequence(0, coalesce(chunks, 1) - 1))", "true"
        )
    )
    return probe_rows.union(build_rows).join(rows.drop("prefix_length"), "doc_id")


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign rows to blocks by minimum shingle hash, which tends to co-locate similar rows."""
    keyed_rows = rows.select(
        "doc_id",
        "n_shingles",
        F.slice("shingles", lit(1), "prefix_length").alias("prefix"),
        array_min("shingles").alias("anchor"),
        (1 + F.size("shingles") / _SHINGLES_PER_ROW_SLOT)
        .cast("decimal(18, 3)")
        .alias("places"),
    )
    grouped_rows = with_group_aggregates(
        keyed_rows, ["anchor"], load=F.sum("places"), neighbours=count("*")
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("load") / block_rows).cast("long"))
    block_id = _rank_by_size(col("load"), col("anchor"), salt)
    return grouped_rows.withColumn("block", block_id).drop("anchor", "load")


def _rank_by_size(size: Column, *key_cols: Column) -> Column:
    """Hash `key_cols` with log-scaled `size` in the high bits, so smaller groups probe larger ones."""
    return shiftleft(ceil(log2(size)), 56) + shiftrightunsigned(xxhash64(*key_cols), 8)


def _explode_prefixes(blocked_rows: DataFrame) -> DataFrame:
    return blocked_rows.select("*", explode("prefix").alias("shingle")).drop("prefix")


def _find_candidate_blocks(
    probe_prefixes: DataFrame, build_prefixes: DataFrame, bound: Fraction
) -> DataFrame:
    """Use prefix and size filters to find other blocks where a row may match one of higher `rank`."""
    prefix_index = build_prefixes.groupBy("shingle", col("block").alias("host")).agg(
        F.min("n_shingles").alias("fewest"),
        F.max("n_shingles").alias("most"),
        F.max("rank").alias("highest"),
    )
    size = col("n_shingles")
    numerator = bound.numerator
    denominator = bound.denominator
    return (
        probe_prefixes.join(prefix_index, "shingle")
        .filter("highest > rank AND host != block")
        .filter(
            (col("most") * denominator >= size * numerator)
            & (size * denominator >= col("fewest") * numerator)
        )
        .select("doc_id", "places", col("host").alias("block"))
        .distinct()
    )


def _multiply(tiles: DataFrame, bound: Fraction) -> DataFrame:
    """Return each matched row's link count and local component representative (`hub`) per tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = tile["shingles"].combine_chunks()
        doc_ids, sizes, copies, is_build_row, chunk = (
            tile[name].to_numpy()
            for name in ("doc_id", "n_shingles", "copies", "is_resident", "chunk")
        )
        distinct_shingles, col_idx = np.unique(
            shingle_sets.flatten().to_numpy(), return_inverse=True
        )
        row_idx = np.repeat(
            np.arange(len(tile)), shingle_sets.value_lengths().to_numpy()
        )

        def make_sparse_block(row_mask: np.ndarray) -> SparseBlock:
            entry_mask = row_mask[row_idx]
            return SparseBlock(
                (np.cumsum(row_mask) - 1)[row_idx[entry_mask]],
                col_idx[entry_mask],
                row_mask.sum(),
            )

        # Compare a block's own rows with each other only in its first tile to avoid double counting.
        right_mask = ~is_build_row | (chunk == 0)
        left = np.flatnonzero(is_build_row)
        right = np.flatnonzero(right_mask)
        overlaps = count_overlaps(
            make_sparse_block(is_build_row),
            make_sparse_block(right_mask),
            len(distinct_shingles),
        )
        overlaps *= bound.numerator + bound.denominator
        is_link = overlaps >= (sizes[left, None] + sizes[right]) * bound.numerator
        is_link &= (left[:, None] < right) | ~is_build_row[right]

        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += is_link @ copies[right]
        link_counts[right] += copies[left] @ is_link
        left_idx, right_idx = is_link.nonzero()
        root_ids = doc_ids[
            label_local_components(left[left_idx], right[right_idx], len(tile))
        ]
        return pa.table(
            {"doc_id": doc_ids, "links": link_counts, "hub": root_ids}
        ).filter(link_counts > 0)

    schema = "doc_id long, links long, hub long"
    return tiles.groupBy("block", "chunk").applyInArrow(multiply_tile, schema)
