"""Detection of documents that leak benchmark items, even with the passages reordered.

A *seed* is an n-gram of `min_match` words. A single pass over the corpus uses a size-bounded Bloom
filter to keep only passages whose seeds may occur in the benchmark. Documents are joined to items
on these seeds, and each candidate pair is compared by greedy string tiling.
Texts are never shuffled and the benchmark is never broadcast, so both can be arbitrarily large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    md5,
    row_number,
    size,
    struct,
    unhex,
)

from binatlas.llm.batches import build_list_array, map_text_batches
from binatlas.llm.tables import IdSet, deduplicate_by_id, select_texts
from binatlas.llm.tiling import Tile, find_greedy_tiles
from binatlas.llm.words import ALPHANUMERIC_TABLE, Words
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import Scope, materialize, materialize_with_metrics

MIN_MATCH, MIN_COVERAGE = 4, 0.5

# Maximum number of 64-bit cells in the Bloom filter (16 MB). A seed sets four bits of one cell.
_FILTER_CELLS = 1 << 21
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)
# Sentinel inserted between non-adjacent passages of a document. No word hashes to this value.
_GAP_TOKEN = 0

_PASSAGE_SCHEMA = (
    "doc_id long, seeds array<long>, passages array<long>, places array<long>"
)
_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
_TILING_SCHEMA = """doc_id long, item_id long, coverage double,
    tiles array<struct<item_start: long, text_start: long, length: long>>"""


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find all document-item pairs where the document covers at least `min_coverage` of the item.

    Coverage is the fraction of the item's words that fall in tiles: non-overlapping common runs of
    at least `min_match` words, in any order. Case and punctuation are ignored.

    Returns `doc_id`, `item_id`, `coverage` and `tiles`. Tiles use zero-based word positions and are
    sorted longest first, with ties broken by position in the item, then in the text.

    Null texts and texts shorter than `min_match` words never match. Items are deduplicated by text,
    keeping the smallest id. Documents are deduplicated by `doc_id`, keeping the maximum text, and
    those with a null id are skipped. Other columns are ignored. Texts are never truncated, and the
    result is empty if either input is empty.
    """
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError("Coverage must lie in (0, 1], and a tile must have a word")
    with Scope(documents.sparkSession) as scope:
        items, metrics = materialize_with_metrics(
            _tokenize_benchmark_items(benchmark, min_match), seeds=F.sum(size("seeds"))
        )
        bloom_filter = _build_seed_bloom_filter(items, metrics["seeds"] or 0)
        texts = deduplicate_by_id(select_texts(documents))
        candidates = materialize(
            _extract_candidate_passages(texts, bloom_filter, min_match)
        )

        document_seeds = candidates.select(
            "doc_id", explode(array_distinct("seeds")).alias("seed")
        )
        item_seeds = _select_discriminative_seeds(
            items, document_seeds, min_match, min_coverage
        )
        candidate_pairs = (
            document_seeds.join(item_seeds, "seed")
            .select("doc_id", "item")
            .distinct()
            .join(candidates.drop("seeds"), "doc_id")
            .join(items.drop("seeds"), "item")
        )
        tilings = candidate_pairs.mapInArrow(
            lambda batches: _compute_tilings(batches, min_match), _TILING_SCHEMA
        )
        return scope.keep(tilings.filter(col("coverage") >= min_coverage))


def flag_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return `contaminated`, `n_items`, and the top `item_id` and its `coverage` per `doc_id`.

    Coverage ties are broken by smallest item id. Clean documents have null `item_id` and `coverage`.
    """
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage")).alias("best")
    overlap_stats = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match
    )
    doc_ids = select_texts(documents).select("doc_id").dropna().distinct()
    return doc_ids.join(overlap_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.coverage",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the uncontaminated documents, deduplicated by id, with all their columns.

    Null and empty texts are kept. Rows with a null id are dropped.
    """
    documents = deduplicate_by_id(documents)
    overlaps = find_benchmark_overlaps(documents, benchmark)
    return IdSet.of(overlaps.select("doc_id").distinct()).remove_from(documents)


def _words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    non_ascii_punctuation = r"[^\x00-\x7f\pL\pM\pN]"
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), non_ascii_punctuation, " "
    )
    return Words.of(normalised, ALPHANUMERIC_TABLE)


def _tokenize_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = _words(batch["text"])
        seeds, starts = words.ngrams(min_match)
        return {
            "item": batch["item"],
            "item_id": batch["item_id"],
            "words": build_list_array(words.offsets, words.hashes),
            "seeds": build_list_array(np.searchsorted(starts, words.offsets), seeds),
        }

    distinct_items = (
        select_texts(benchmark, "item_id")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    schema = "item binary, item_id long, words array<long>, seeds array<long>"
    return map_text_batches(
        distinct_items.withColumn("item", unhex(md5("text"))), tokenize_batch, schema
    )


def _build_seed_bloom_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds. A very large benchmark only adds false positives."""
    cells = np.zeros(min(8 << seed_count.bit_length(), _FILTER_CELLS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    cell_masks = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(col("seed").bitwiseAND(len(cells) - 1).alias("cell"))
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _extract_candidate_passages(
    texts: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Extract the words and positions of seeds that pass the filter. Only these can form tiles."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = _words(batch["text"])
        seeds, starts = words.ngrams(min_match)
        cells = broadcast_filter.value[seeds & (len(broadcast_filter.value) - 1)]
        for shift in _BLOOM_HASH_SHIFTS:
            hit_indices = np.flatnonzero(cells >> (seeds >> shift & 63) & 1)
            seeds = seeds[hit_indices]
            starts = starts[hit_indices]
            cells = cells[hit_indices]
        word_indices = np.unique(starts[:, None] + np.arange(min_match))
        offsets = np.searchsorted(word_indices, words.offsets)
        return {
            "doc_id": batch["doc_id"],
            "seeds": build_list_array(np.searchsorted(starts, words.offsets), seeds),
            "passages": build_list_array(offsets, words.hashes[word_indices]),
            "places": build_list_array(
                offsets, word_indices - words.offsets[words.text_at(word_indices)]
            ),
        }

    return map_text_batches(texts, scan_batch, _PASSAGE_SCHEMA).filter(
        size("seeds") > 0
    )


def _select_discriminative_seeds(
    items: DataFrame, document_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as those alone cannot reach `min_coverage`.

    This prefix filtering stops common phrases from generating candidate pairs, and loses no overlaps.
    """
    document_frequencies = document_seeds.groupBy("seed").agg(
        count("*").alias("documents")
    )
    item_seeds = items.select(
        "item", size("words").alias("size"), explode("seeds").alias("seed")
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("documents"), "seed")
    )
    return (
        join_lookup(item_seeds, document_frequencies, ["seed"])
        .withColumn("reach", rank * min_match / col("size"))
        .filter(col("reach") >= min_coverage)
        .select("item", "seed")
        .distinct()
    )


def _compute_tilings(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for words, passages, positions in zip(
            batch["words"], batch["passages"], batch["places"]
        ):
            positions = positions.values.to_numpy()
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            text = np.insert(passages.values.to_numpy(), gaps, _GAP_TOKEN)
            positions = np.insert(positions, gaps, 0)
            tiles = find_greedy_tiles(
                words.values.to_numpy().tolist(), text.tolist(), min_match
            )
            coverages.append(sum(tile.length for tile in tiles) / len(words))
            tilings.append([(i, positions[j], length) for i, j, length in tiles])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "item_id": batch["item_id"],
                "coverage": pa.array(coverages, pa.float64()),
                "tiles": pa.array(tilings, _TILES_TYPE),
            }
        )
