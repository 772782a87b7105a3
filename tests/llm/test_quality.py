"""Test the sharded Kneser-Ney model against the reference recursion. Junk texts are synthetic."""

import math
import re
import time
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from binatlas.llm import blocks
from binatlas.llm.count_shards import KeyValueLookup
from binatlas.llm.kneser_ney import WORDS_PER_PSEUDO_WORD, KneserNeyModel
from binatlas.llm.quality import classify_quality
from binatlas.llm.vocabulary import BEGIN, END, FIRST_WORD_ID, REPEAT, extract_trigrams
from tests.helpers import assert_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_ids,
)

TRUSTED_TEXTS = [" ".join(generate_prose(seed, 80)) for seed in range(60)]
WORD_COUNTS = Counter(" ".join(TRUSTED_TEXTS).encode().split())
KINDS = [rb"a-z", rb"A-Z", rb"0-9", rb".,;:!?'\"()\-", rb"\x80-\xff"]
KINDS = [b"[%s]" % char_class for char_class in [*KINDS, b"^" + b"".join(KINDS)]]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "a model [1]")
    KneserNeyModel.train(
        documents(spark, enumerate(TRUSTED_TEXTS)), path, shard_tokens=150
    )
    return KneserNeyModel.load(spark, path)


def trigrams(text, least=1):
    """Return the trigrams of `text`, using tuples as placeholder tokens.

    Placeholders replace consecutive repeats and words that occur fewer than `least` times in
    `TRUSTED_TEXTS`.
    """
    words = text.encode().split()
    tokens = [BEGIN, BEGIN]
    for previous_word, word in zip([b"", *words], words):
        shape = tuple(bool(re.search(char_class, word)) for char_class in KINDS)
        token = word.lower() if WORD_COUNTS[word.lower()] >= least else shape
        tokens.append((REPEAT,) if word.lower() == previous_word.lower() else token)
    return list(zip(tokens, tokens[1:], [*tokens[2:], END]))


def test_maps_unknown_words_to_shapes_and_repeated_words_to_repeat_token(spark, model):
    docs_df = table(
        spark, [(0, "The the zzz yyy z#"), (1, "z#")], "doc_id long, text string"
    )
    ngrams = model.vocabulary.map_tokens(
        docs_df.coalesce(1),
        lambda batch: pa.record_batch(
            dict(zip("uvw", extract_trigrams(batch.padded(batch.tokens))))
        ),
        "u long, v long, w long",
    ).collect()
    known, repeat, lowercase, same_shape, with_symbol, end, with_symbol_again, _ = (
        ngram[2] for ngram in ngrams
    )
    assert known >= FIRST_WORD_ID and (repeat, end) == (REPEAT, END)
    assert lowercase == same_shape != with_symbol == with_symbol_again and ngrams[6][
        :2
    ] == (BEGIN, BEGIN)


def test_sharded_perplexities_match_reference_recursion(spark, model):
    assert np.diff(model.counts.shards.borders).max() > 1
    assert model.vocabulary.shard_count > 1 and 1 in WORD_COUNTS.values()
    pairs = [
        pair
        for text in TRUSTED_TEXTS
        for pair in zip(trigrams(text), trigrams(text, least=2))
    ]
    train_ngrams = [ngram for pair in pairs for ngram in set(pair)]
    vocab_size = FIRST_WORD_ID + len(WORD_COUNTS)
    probability = brute_force.kneser_ney(train_ngrams, vocab_size)
    context = pairs[5][0][:2]
    seen_tokens = {ngram[2] for ngram in train_ngrams}
    tokens = [*seen_tokens, *[None] * (vocab_size - len(seen_tokens))]
    assert sum(probability((*context, w)) for w in tokens) == pytest.approx(1)

    unseen_texts = [" ".join(generate_prose(seed, 50)) for seed in range(90, 99)]
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, *TRUSTED_TEXTS[:5], *unseen_texts])
    expected = []
    for doc_id, text in deduplicate_by_id(rows).items():
        ngrams, placeholder_divisor = trigrams(text), WORDS_PER_PSEUDO_WORD + vocab_size
        probabilities = {
            g: probability(g) / placeholder_divisor ** isinstance(g[2], tuple)
            for g in set(ngrams)
        }
        perplexity = math.exp(
            -sum(math.log(probabilities[ngram]) for ngram in ngrams) / len(ngrams)
        )
        expected.append(
            (doc_id, len(ngrams) - 1, perplexity if len(ngrams) > 1 else None)
        )
    assert_rows(model.perplexities(documents(spark, rows)), expected, error=2e-4)
    assert_rows(
        model.perplexities(documents(spark, rows), 150_000), expected, error=2e-4
    )


def test_scoring_removes_shuffle_files_without_garbage_collection(spark, model):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def score_spy(*args):
        files_before.append(list_shuffle_files())
        plans.append(original_score(*args))
        return plans[-1]

    files_before = []
    plans = []
    original_score = KneserNeyModel._score
    original_conf = spark.conf.get(blocks.SHUFFLE_CLEANUP_CONF)
    docs_df = documents(spark, enumerate(TRUSTED_TEXTS))
    with patch.object(KneserNeyModel, "_score", score_spy):
        with patch.object(blocks, "release_shuffles", lambda _: None):
            model.perplexities(docs_df, slice_bytes=len("".join(TRUSTED_TEXTS)) - 1)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before[0] and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(plans) == 2 and not list_shuffle_files() - files_before[0]
    assert spark.conf.get(blocks.SHUFFLE_CLEANUP_CONF) == original_conf


def test_lookup_handles_collisions_extreme_keys_and_empty_input():
    keys = np.array([7, -(2**63), 7, 2**63 - 1])
    query_keys = np.array([2**63 - 1, 2**63 - 2, 7])
    assert KeyValueLookup(keys, np.arange(4), default=-1)[query_keys].tolist() == [
        3,
        -1,
        0,
    ]
    assert (
        KeyValueLookup(keys[:0], np.arange(0), default=-1)[query_keys].tolist()
        == [-1] * 3
    )


def test_known_words_have_lower_perplexity_than_unknown_word_of_same_shape(
    spark, tmp_path
):
    words = [f"w{i}" for i in range(70_000)]
    texts = [" ".join(words), " ".join(words[::-1]), "w0 once1 w1"]
    model = KneserNeyModel.train(
        documents(spark, enumerate(texts)), str(tmp_path / "model")
    )
    assert len(model.vocabulary) == FIRST_WORD_ID + 70_001

    eval_df = documents(spark, enumerate(["never1", "once1", *words]))
    scores = dict(model.perplexities(eval_df).select("doc_id", "perplexity").collect())
    assert scores.pop(0) > max(scores.values())


def test_keeps_unseen_prose_and_rejects_junk_in_each_language(spark):
    def generate_text(seed, lang):
        words = enumerate(generate_prose(seed, 60))
        return " ".join(
            word if lang != "b" else f"{word}{pos % 3}" for pos, word in words
        )

    clean_rows = [
        (doc_id, generate_text(doc_id, "ab"[doc_id % 2]), "ab"[doc_id % 2])
        for doc_id in range(500)
    ]
    clean_rows += [
        (doc_id, generate_text(doc_id, None), None) for doc_id in range(500, 510)
    ]
    corruptions = [
        " | ".join,
        "### ".join,
        lambda words: " ".join(np.repeat(words, 20)),
    ]
    junk = [
        corruptions[seed % 3](generate_text(seed, "a").split()) for seed in range(30)
    ] + [None, "", " "]
    junk = [
        (doc_id, corrupted_text, "ab"[doc_id % 2])
        for doc_id, corrupted_text in enumerate(junk, 1000)
    ]
    edge_case_rows = [clean_rows[0], (None, "x", "a")]
    docs_df = table(
        spark,
        clean_rows + junk + edge_case_rows,
        "doc_id long, text string, lang string",
    )

    quality_df = classify_quality(
        with_conflicting_columns(docs_df), spark.range(400).toDF("doc_id")
    )
    assert_rows(
        quality_df.select("doc_id", "keep"),
        [(row[0], row[0] < 1000) for row in clean_rows + junk],
    )
    cutoffs = dict(
        quality_df.filter("keep").select("lang", "cutoff").distinct().collect()
    )
    assert len(cutoffs) == 3 and cutoffs["a"] < cutoffs["b"]


def test_duplicates_and_junk_do_not_change_cutoff_of_sparsely_labelled_language(spark):
    def classify(docs, trusted_ids):
        docs = table(spark, docs, "doc_id long, text string, lang string")
        quality_df = classify_quality(
            docs, table(spark, [(doc_id,) for doc_id in trusted_ids], "doc_id long")
        )
        return {row.doc_id: (row.cutoff, row.keep) for row in quality_df.collect()}

    clean_rows = [
        (doc_id, " ".join(generate_prose(doc_id, 60)), "a" if doc_id < 200 else "thin")
        for doc_id in range(260)
    ]
    clean_rows.append((260, "thank you very much " * 30, "thin"))
    duplicates = [(doc_id, clean_rows[260][1], "thin") for doc_id in range(1000, 1500)]
    junk = [
        (doc_id, clean_rows[doc_id % 200][1].replace(" ", "### "), "spam")
        for doc_id in range(2000, 2100)
    ]
    trusted_ids = [*range(215), 260]

    baseline_results = classify(clean_rows, trusted_ids)
    noisy_results = classify(
        clean_rows + duplicates + junk, [*trusted_ids, *range(1000, 1250)]
    )
    assert (
        all(keep for _, keep in baseline_results.values())
        and baseline_results.items() <= noisy_results.items()
    )
    assert not any(noisy_results[doc_id][1] for doc_id, _, _ in junk)
