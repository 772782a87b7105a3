"""Build the document-by-shingle incidence matrix and prune it for a similarity join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from binatlas.llm.batches import (
    build_list_array,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    map_in_bounded_batches,
)
from binatlas.llm.blocks import (
    BLOCK_SCHEMA,
    RecordCodec,
    group_by_shard,
    shard_id_expr,
    compute_shard_ids,
)
from binatlas.llm.words import WHITESPACE_TABLE, Words, hash_segments
from binatlas.scratch import materialize_with_metrics
from binatlas.session import get_parallelism

# Target number of nonzero matrix cells per task.
CELLS_PER_SHARD = 2_000_000
# Hot shingle thresholds: minimum share of all cells (caps their number) and minimum document count.
HOT_SHARE, HOT_DOCUMENTS = 1 / 2_000_000, 256

_CELL_CODEC = RecordCodec("i8", "i8")
_RANKED_CELL_CODEC = RecordCodec("i8", "i8", "u1")
_PROFILE_SCHEMA = """doc_id long, n_shingles long, fingerprint binary,
    repeated array<struct<shingle: long, documents: long>>"""
_ROW_SCHEMA = (
    "doc_id long, n_shingles long, copies long, prefix_length int, shingles array<long>"
)


def compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, and their offsets.

    A text with 1 to `n - 1` words produces a single shingle.
    """
    words = Words.of(texts, WHITESPACE_TABLE)
    counts = words.counts
    lengths = np.maximum(counts - n + 1, 0)
    is_short = (counts > 0) & (counts < n)
    short_hashes = hash_segments(
        words.hashes[concat_ranges(words.offsets[:-1][is_short], counts[is_short])],
        counts[is_short],
    )
    hashes = np.insert(
        words.ngrams(n)[0],
        lengths_to_offsets(lengths)[:-1][is_short],
        short_hashes.view(np.int64),
    )

    offsets = lengths_to_offsets(lengths + is_short)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


@dataclass(frozen=True)
class Incidence:
    """A document-by-shingle incidence matrix.

    `sets` has `doc_id`, `n_shingles` and a `fingerprint` that is equal for identical shingle sets.
    """

    texts: DataFrame
    n: int
    sets: DataFrame
    cell_count: int
    hot: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: DataFrame, n: int) -> "Incidence":
        """Profile the matrix in one pass, detecting hot shingles from repeats within each batch."""

        def profile_batch(batch: pa.RecordBatch) -> dict:
            shingles, offsets = compute_shingle_sets(batch["text"], n)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            repeated = pa.StructArray.from_arrays(
                _count_repeated_shingles(shingles), ["shingle", "documents"]
            )
            return {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": digests,
                "repeated": build_list_array(
                    np.array([0] + [len(repeated)] * len(batch)), repeated
                ),
            }

        profiles, metrics = materialize_with_metrics(
            map_text_batches(texts, profile_batch, _PROFILE_SCHEMA),
            cells=F.sum("n_shingles"),
        )
        cell_count = metrics["cells"] or 0
        hot_shingles = (
            profiles.select(inline("repeated"))
            .groupBy("shingle")
            .agg(F.sum("documents").alias("documents"))
            .where(col("documents") >= max(HOT_DOCUMENTS, cell_count * HOT_SHARE))
            .toArrow()
        )
        hot_columns = (
            hot_shingles["shingle"].to_numpy(),
            hot_shingles["documents"].to_numpy(),
        )
        return cls(texts, n, profiles.drop("repeated"), cell_count, hot_columns)

    def linkable_rows(self, candidates: DataFrame, threshold: Fraction) -> DataFrame:
        """Return the matrix rows of `candidates` `(doc_id, n_shingles, copies)` that could match.

        Shingles unique to one document cannot contribute to an overlap and are pruned. A match
        requires an overlap of `threshold` times the set size, so rows with fewer remaining shingles
        are dropped. Shingles are sorted rarest first for prefix filtering: matching rows share at
        least one of their first `prefix_length` shingles.
        """
        shards = max(
            get_parallelism(candidates.sparkSession),
            math.ceil(self.cell_count / CELLS_PER_SHARD),
        )

        def build_rows(documents: pa.Table, blocks: pa.Table) -> pa.Table:
            doc_ids, shingles, freq_buckets = _RANKED_CELL_CODEC.gather(
                blocks["block"].to_pylist()
            )
            rows = pd.Index(documents["doc_id"].to_numpy()).get_indexer(doc_ids)
            shared_counts = np.bincount(rows[rows >= 0], minlength=len(documents))
            set_sizes = documents["n_shingles"].to_numpy()
            slack = (
                shared_counts
                + (-set_sizes * threshold.numerator) // threshold.denominator
            )
            can_match = slack >= 0
            cells = np.flatnonzero(np.append(can_match, False)[rows])
            cells = cells[
                np.lexsort((shingles[cells], rows[cells] * 256 + freq_buckets[cells]))
            ]
            shingle_sets = build_list_array(
                lengths_to_offsets(shared_counts[can_match]), shingles[cells]
            )
            return (
                documents.drop("shard")
                .filter(can_match)
                .append_column(
                    "prefix_length", pa.array(slack[can_match] + 1, pa.int32())
                )
                .append_column("shingles", shingle_sets)
            )

        doc_shard = shard_id_expr("doc_id", shards).alias("shard")
        return (
            group_by_shard(
                candidates.select("doc_id", "n_shingles", "copies", doc_shard), shards
            )
            .cogroup(group_by_shard(self._shared_cells(shards), shards))
            .applyInArrow(build_rows, _ROW_SCHEMA)
        )

    def _shared_cells(self, shards: int) -> DataFrame:
        """Count documents per shingle, then reshard the cells of shared shingles by document.

        Hot shingles are already known to be shared, so their cells are sharded by document from the
        start to avoid skew. The choice of hot shingles affects load balance, never the result.
        """
        n = self.n
        hot_broadcast = self.texts.sparkSession.sparkContext.broadcast(self.hot)

        def shard_by_shingle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hot_shingles = pd.Index(hot_broadcast.value[0])
            for batch in batches:
                shingles, offsets = compute_shingle_sets(batch["text"], n)
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
                shard_ids = shingles % shards
                is_hot = hot_shingles.get_indexer(shingles) >= 0
                shard_ids[is_hot] = compute_shard_ids(doc_ids[is_hot], shards)
                yield _CELL_CODEC.scatter(shard_ids, doc_ids, shingles)

        def shard_by_document(blocks: pa.Table) -> pa.Table:
            doc_ids, shingles = _CELL_CODEC.gather(blocks["block"].to_pylist())
            doc_freqs = np.zeros(len(doc_ids), np.int64)
            for hashes, counts in (
                _count_repeated_shingles(shingles),
                hot_broadcast.value,
            ):
                indices = pd.Index(hashes).get_indexer(shingles)
                doc_freqs[indices >= 0] = counts[indices[indices >= 0]]
            shared_cells = np.flatnonzero(doc_freqs)
            doc_ids = doc_ids[shared_cells]
            freq_buckets = 6 * np.log2(doc_freqs[shared_cells])
            shard_ids = compute_shard_ids(doc_ids, shards)
            output_blocks = _RANKED_CELL_CODEC.scatter(
                shard_ids, doc_ids, shingles[shared_cells], freq_buckets
            )
            return pa.table(output_blocks)

        cells = map_in_bounded_batches(self.texts, shard_by_shingle, BLOCK_SCHEMA)
        return group_by_shard(cells, shards).applyInArrow(
            shard_by_document, BLOCK_SCHEMA
        )


def _count_repeated_shingles(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur more than once, and their counts."""
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    starts, lengths = find_runs(duplicates)
    return duplicates[starts], lengths + 1
