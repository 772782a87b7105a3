"""A sharded trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Neither the model nor its vocabulary has to fit on one machine. Trigrams `(u, v, w)` are sharded by
context, with contexts that share a `v` kept adjacent, so scoring a trigram needs only its shard,
the bigram counts for `v` and the unigram count of `w`. Scoring joins the corpus words with their
ids and unigram counts, shuffles each trigram to its shard, joins it with that shard's counts, and
shuffles back one partial sum per document.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from binatlas.llm import blocks
from binatlas.llm.batches import lengths_to_offsets, find_runs
from binatlas.llm.blocks import BLOCK_SCHEMA, RecordCodec
from binatlas.llm.count_shards import (
    ShardedCountTable,
    KeyValueLookup,
    find_key_run_starts,
    compute_count_of_counts,
    sum_counts_by_key,
)
from binatlas.llm.tables import deduplicate_by_id, select_texts
from binatlas.llm.vocabulary import (
    FIRST_WORD_ID,
    TokenizedBatch,
    Vocabulary,
    is_placeholder_token,
    extract_trigrams,
)
from binatlas.llm.words import mix64
from binatlas.scratch import Scope, materialize
from binatlas.session import run_in_parallel, get_parallelism
from binatlas.sources.folder import Folder

# A placeholder token's probability is divided by this value plus the vocabulary size. With a fixed
# divisor, unknown words would become more likely than rare known ones as the training corpus grows.
WORDS_PER_PSEUDO_WORD = 1 << 15
# Costs are fixed-point integers in this fraction of a nat, so sums are independent of row order.
_COST_UNIT = 2.0**-12
_DOCUMENTS_PER_SHARD = 200_000
_GROUPS_PER_SHARD = 16
# There are far fewer distinct words than distinct trigrams, so a vocabulary shard covers more text.
_WORD_SHARD_BYTES_PER_TOKEN = 16
# Scoring shuffles more data than it reads, so slices are scored sequentially to limit disk usage.
_SLICE_BYTES, _MOST_SLICES = 192 << 20, 8
# Standard discounts for counts of 1, 2 and 3+, used when data is too sparse for a valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The keys are `(v, u, w)`, `(v, w)` and `w`: the context, then the predicted token.
_TRIGRAMS = ShardedCountTable("trigrams", 3)
_BIGRAMS = ShardedCountTable("bigrams", 2)
_UNIGRAMS = ShardedCountTable("unigrams", 1)
_TRAINING_TOKEN_CODEC = RecordCodec("i1", "i8")
_REQUEST_CODEC = RecordCodec("i8", "i8", "i8", "i8", "i8")
_COST_CODEC = RecordCodec("i8", "i8", "i8")
_TOKEN_COUNT_SCHEMA = "token long, n long"
_SMALL_TABLES_FILE_NAME = "model.npz"


def estimate_discounts(count_of_counts: list[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    discounts = _FALLBACK_DISCOUNTS
    if all(count_of_counts):
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return np.array([0.0, *discounts])


class NgramCountTable:
    """Sorted n-gram counts of one order. Every context present must include all of its n-grams."""

    def __init__(self, columns: list[np.ndarray], discounts: np.ndarray):
        *context, w, counts = columns
        starts = find_key_run_starts(context)
        context_keys = _hash_columns(context)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        discounted_probs = (counts - ngram_discounts) / np.repeat(
            totals, np.diff(starts, append=len(counts))
        )
        self._own = KeyValueLookup(
            _hash_columns([context_keys, w]), discounted_probs, default=0.0
        )
        self._left_over = KeyValueLookup(
            context_keys[starts],
            np.add.reduceat(ngram_discounts, starts) / totals,
            -1.0,
        )

    def interpolate(
        self,
        context: Sequence[np.ndarray],
        w: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each n-gram's discounted probability plus its weighted lower-order probability."""
        context_keys = _hash_columns(context)
        backoff_weights = self._left_over[context_keys]
        probs = lower_order_probs.copy()
        # Unseen contexts back off entirely to the lower order, so skip their n-gram lookups.
        seen = np.flatnonzero(backoff_weights >= 0)
        discounted_probs = self._own[_hash_columns([context_keys[seen], w[seen]])]
        probs[seen] = discounted_probs + backoff_weights[seen] * lower_order_probs[seen]
        return probs


@dataclass(frozen=True)
class ShardMap:
    """Range-partitions token groups into shards, sizing each group's range by its frequency.

    To handle skew, a frequent `v` spans multiple shards and the hash of `u` selects one of them.
    """

    borders: np.ndarray

    def __len__(self) -> int:
        return int(self.borders[-1]) + 1

    def of_trigrams(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        group = v % (len(self.borders) - 1)
        fraction = (mix64(u) >> 32) / 2**32
        return (self.borders[group] + fraction * np.diff(self.borders)[group]).astype(
            np.int64
        )

    def of_bigrams(self, v: np.ndarray) -> np.ndarray:
        return self.borders[v % (len(self.borders) - 1)].astype(np.int64)


@dataclass(frozen=True)
class NgramCountStore:
    """The metadata a task needs to load any count shard and score its trigrams.

    `spectra` holds the count-of-counts for each n-gram order, and `reserved` holds the unigram
    counts for token ids below `FIRST_WORD_ID`.
    """

    folder: Folder
    shards: ShardMap
    token_count: int
    reserved: np.ndarray
    spectra: dict[str, list[int]]

    def costs(
        self, trigrams: NgramCountTable, bigrams: NgramCountTable, *requests: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-probability per `(u, v, w, unigram count of w)` in cost units."""
        u, v, w, counts = requests
        probs = trigrams.interpolate(
            [v, u], w, bigrams.interpolate([v], w, self._unigram(counts))
        )
        probs[is_placeholder_token(w)] /= WORDS_PER_PSEUDO_WORD + self.token_count
        return np.rint(np.log(probs) / -_COST_UNIT).astype(np.int64)

    def tables(self, shard: int) -> tuple[NgramCountTable, NgramCountTable]:
        """Load a shard's trigrams and the bigrams of its token groups.

        The first group may start in an earlier shard.
        """
        first_group = np.searchsorted(self.shards.borders[:-1], shard, side="right") - 1
        bigram_shards = sorted({int(self.shards.borders[first_group]), shard})
        return self._table(_TRIGRAMS, [shard]), self._table(_BIGRAMS, bigram_shards)

    def _table(self, order: ShardedCountTable, shards: list[int]) -> NgramCountTable:
        return NgramCountTable(order.read(self.folder, *shards), self._discounts(order))

    def _discounts(self, order: ShardedCountTable) -> np.ndarray:
        return estimate_discounts(self.spectra[order.name][:4])

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        # Each distinct bigram adds one to the continuation count of its last token.
        total = sum(self.spectra[_BIGRAMS.name])
        discounts = self._discounts(_UNIGRAMS)
        if not total:
            return np.full(len(counts), 1 / self.token_count)
        backoff_mass = discounts[[1, 2, 3, 3, 3]] @ self.spectra[_UNIGRAMS.name]
        return (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass / self.token_count
        ) / total


@dataclass(frozen=True)
class KneserNeyModel:
    """A Kneser-Ney trigram model stored in a folder that the executors can read."""

    vocabulary: Vocabulary
    counts: NgramCountStore

    @classmethod
    def train(
        cls, documents: DataFrame, path: str, shard_tokens: int = 1 << 20
    ) -> "KneserNeyModel":
        """Count every word and trigram in trusted `documents` and write the model to a new folder.

        Nothing is pruned. Singleton words are also used to model out-of-vocabulary words: their
        trigrams are counted a second time with each singleton replaced by its word shape. An empty
        corpus produces a uniform model.
        """
        spark = documents.sparkSession
        texts = select_texts(documents)
        vocabulary = Vocabulary.of(
            texts, path, shard_tokens * _WORD_SHARD_BYTES_PER_TOKEN
        )
        with Scope(spark):
            shard_map, trigrams = _count_trigrams(texts, vocabulary, path, shard_tokens)
        blocks.release_shuffles(spark)

        # Lower orders use continuation counts (distinct predecessors) rather than occurrences.
        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, run in blocks.iter_shard_runs(batches):
                v, _, w, _ = _TRIGRAMS.gather(run)
                v, w, counts = sum_counts_by_key(v, w, np.ones_like(w))
                yield _BIGRAMS.scatter(shard_map.of_bigrams(v), v, w, counts)

        def count_unigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, run in blocks.iter_shard_runs(batches):
                w, counts = np.unique(_BIGRAMS.gather(run)[1], return_counts=True)
                yield _UNIGRAMS.scatter(vocabulary.shard_of(w), w, counts)

        def select_reserved_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, run in blocks.iter_shard_runs(batches):
                w, counts = _UNIGRAMS.gather(run)
                yield pa.record_batch(
                    {"token": w[w < FIRST_WORD_ID], "n": counts[w < FIRST_WORD_ID]}
                )

        partial_counts = trigrams.mapInArrow(count_bigrams, BLOCK_SCHEMA)
        bigrams = _BIGRAMS.store(partial_counts, path, len(shard_map))
        partial_counts = bigrams.mapInArrow(count_unigrams, BLOCK_SCHEMA)
        unigrams = _UNIGRAMS.store(partial_counts, path, vocabulary.shard_count)
        reserved_counts, *count_of_counts = run_in_parallel(
            spark,
            lambda: _sum_token_counts(
                unigrams.mapInArrow(select_reserved_counts, _TOKEN_COUNT_SCHEMA),
                FIRST_WORD_ID,
            ),
            lambda: compute_count_of_counts(trigrams),
            lambda: compute_count_of_counts(bigrams),
            lambda: compute_count_of_counts(unigrams),
        )

        buffer = io.BytesIO()
        vocab_metadata = [vocabulary.shard_count, vocabulary.size]
        np.savez(
            buffer,
            words=vocab_metadata,
            borders=shard_map.borders,
            reserved=reserved_counts,
            spectra=count_of_counts,
        )
        with Folder.at(spark, path).create(_SMALL_TABLES_FILE_NAME) as file:
            file.write(buffer.getvalue())
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        folder = Folder.at(spark, path)
        orders = (_TRIGRAMS.name, _BIGRAMS.name, _UNIGRAMS.name)
        with folder.open(_SMALL_TABLES_FILE_NAME) as file, np.load(file) as metadata:
            vocabulary = Vocabulary(folder, *metadata["words"].tolist())
            count_of_counts = dict(zip(orders, metadata["spectra"].tolist()))
            shard_map = ShardMap(metadata["borders"])
            reserved_counts = metadata["reserved"]
        return cls(
            vocabulary,
            NgramCountStore(
                folder, shard_map, len(vocabulary), reserved_counts, count_of_counts
            ),
        )

    def perplexities(
        self, documents: DataFrame, slice_bytes: int = _SLICE_BYTES
    ) -> DataFrame:
        """Return `(doc_id, n_words, perplexity)`, scoring every word and the end-of-text token.

        Perplexity is null for null texts and texts with no words. Rows with a null id are dropped,
        and duplicate ids keep the text that sorts last. `slice_bytes` does not affect the results.
        """
        spark = documents.sparkSession
        texts = deduplicate_by_id(select_texts(documents))
        doc_count, text_bytes = texts.select(
            count("*"), F.sum(octet_length("text"))
        ).first()
        slice_count = min(math.ceil((text_bytes or 1) / slice_bytes), _MOST_SLICES)
        doc_shard_count = max(
            get_parallelism(spark),
            math.ceil(doc_count / slice_count / _DOCUMENTS_PER_SHARD),
        )
        scores = []
        for slice_index in range(slice_count):
            in_slice = pmod(xxhash64("doc_id"), lit(slice_count)) == slice_index
            with blocks.short_lived_shuffles(spark):
                scores.append(
                    materialize(self._score(texts.filter(in_slice), doc_shard_count))
                )
            blocks.release_shuffles(spark)
        return reduce(lambda left, right: left.union(right), scores)

    def _score(self, texts: DataFrame, doc_shard_count: int) -> DataFrame:
        count_store = self.counts

        def build_requests(batch: TokenizedBatch) -> pa.RecordBatch:
            u, v, w = extract_trigrams(batch.padded(batch.tokens))
            counts = np.insert(batch.counts, np.cumsum(batch.lengths), 0)
            counts[w < FIRST_WORD_ID] = count_store.reserved[w[w < FIRST_WORD_ID]]
            doc_ids = np.repeat(batch.ids, batch.lengths + 1)
            return _REQUEST_CODEC.scatter(
                count_store.shards.of_trigrams(u, v), doc_ids, u, v, w, counts
            )

        def score_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard = tables = None
            for shard, run in blocks.iter_shard_runs(batches):
                if shard != loaded_shard:
                    del tables
                    loaded_shard = shard
                    tables = count_store.tables(shard)
                doc_ids, *requests = _REQUEST_CODEC.gather(run)
                costs = count_store.costs(*tables, *requests)
                starts, token_counts = find_runs(doc_ids)
                doc_ids = doc_ids[starts]
                costs = np.add.reduceat(costs, starts)
                yield _COST_CODEC.scatter(
                    blocks.compute_shard_ids(doc_ids, doc_shard_count),
                    doc_ids,
                    token_counts,
                    costs,
                )

        def compute_perplexities(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, (doc_ids, token_counts, costs) in blocks.iter_shard_sums(
                batches, _COST_CODEC
            ):
                perplexity = pa.array(
                    np.exp(costs * _COST_UNIT / token_counts), mask=token_counts == 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_words": token_counts - 1,
                        "perplexity": perplexity,
                    }
                )

        requests = self.vocabulary.map_tokens(
            texts, build_requests, BLOCK_SCHEMA, _UNIGRAMS
        )
        partial_costs = blocks.rebalance_by_shard(requests).mapInArrow(
            score_requests, BLOCK_SCHEMA
        )
        schema = "doc_id long, n_words long, perplexity double"
        return blocks.repartition_by_shard(partial_costs).mapInArrow(
            compute_perplexities, schema
        )


def _count_trigrams(
    texts: DataFrame, vocabulary: Vocabulary, path: str, shard_tokens: int
) -> tuple[ShardMap, DataFrame]:
    """Count trigrams and write them to shards of about `shard_tokens` occurrences each."""

    def encode_batch(batch: TokenizedBatch) -> pa.RecordBatch:
        singleton_shapes = batch.padded(np.where(batch.counts == 1, batch.shapes, 0))
        block = _TRAINING_TOKEN_CODEC.pack(singleton_shapes, batch.padded(batch.tokens))
        return pa.record_batch({"block": [block], "n": [len(singleton_shapes)]})

    encoded = materialize(
        vocabulary.map_tokens(texts, encode_batch, "block binary, n long")
    )
    blocks.release_shuffles(texts.sparkSession)
    total_tokens = encoded.select(F.sum("n")).first()[0]
    group_count = _GROUPS_PER_SHARD * math.ceil((total_tokens or 1) / shard_tokens)

    def count_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_count_tokens(v % group_count))
            for _, v, _ in _iter_training_trigrams(batches)
        )

    group_sizes = _sum_token_counts(
        encoded.mapInArrow(count_by_group, _TOKEN_COUNT_SCHEMA), group_count
    )
    shard_map = ShardMap(lengths_to_offsets(group_sizes) / shard_tokens)

    def count_trigrams_per_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for u, v, w in _iter_training_trigrams(batches):
            v, u, w, counts = sum_counts_by_key(v, u, w, np.ones_like(w))
            yield _TRIGRAMS.scatter(shard_map.of_trigrams(u, v), v, u, w, counts)

    partial_counts = encoded.mapInArrow(count_trigrams_per_block, BLOCK_SCHEMA)
    return shard_map, _TRIGRAMS.store(partial_counts, path, len(shard_map))


def _iter_training_trigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield each block's trigrams, plus word-shape variants of those that contain a singleton."""
    for batch in batches:
        for block in batch["block"]:
            singleton_shapes, tokens = _TRAINING_TOKEN_CODEC.gather([block.as_py()])
            variant_tokens = np.where(
                is_placeholder_token(singleton_shapes), singleton_shapes, tokens
            )
            column_pairs = list(
                zip(extract_trigrams(tokens), extract_trigrams(variant_tokens))
            )
            is_changed = np.logical_or.reduce(
                [original != variant for original, variant in column_pairs]
            )
            yield [
                np.concatenate([original, variant[is_changed]])
                for original, variant in column_pairs
            ]


def _count_tokens(tokens: np.ndarray) -> dict:
    counts = np.bincount(tokens)
    return {"token": np.flatnonzero(counts), "n": counts[counts > 0]}


def _sum_token_counts(partial_counts: DataFrame, size: int) -> np.ndarray:
    table = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[table["token"].to_numpy()] = table["n"].to_numpy()
    return totals


def _hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(lambda keys, tokens: mix64(keys).view(np.int64) + tokens, columns)
