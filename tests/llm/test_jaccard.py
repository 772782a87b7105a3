"""Test the blocked similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from binatlas.llm import jaccard, shingles
from binatlas.llm.jaccard import find_jaccard_groups, jaccard_join
from binatlas.llm.sparse_product import SparseBlock, count_overlaps
from tests.helpers import assert_rows, settings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    documents,
    generate_prose,
    with_edge_case_ids,
)


def assert_join_and_groups(spark, rows, expected, **options):
    assert_rows(jaccard_join(documents(spark, rows), **options), expected)
    assert_rows(
        find_jaccard_groups(documents(spark, rows), **options),
        [row[:3] for row in expected],
    )


def test_overlap_counts_are_exact_for_sparse_and_dense_columns():
    density = np.repeat([0.005, 0.05, 0.9], 1100)
    left, right = (
        np.random.default_rng(num_rows).random((num_rows, 3300)) < density
        for num_rows in (90, 120)
    )
    blocks = [SparseBlock(*matrix.nonzero(), len(matrix)) for matrix in (left, right)]
    assert (count_overlaps(*blocks, 3300) == left.astype(float) @ right.T).all()


def test_handles_duplicates_chains_ties_and_skew_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_DOCUMENTS", 20)
    rng = random.Random(0)
    footer = generate_prose(0, 25)
    long_text = generate_prose(1, 400)
    texts = [
        generate_prose(seed, rng.randrange(1, 60)) + footer for seed in range(10, 70)
    ]
    texts += [long_text[start : start + 100] for start in range(0, 300, 10)]
    for _ in range(120):
        edited = generate_prose(2, 90)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(90)] = f"edit{rng.random()}"
        texts.append(edited)
    # A Jaccard similarity of 3/4 is exactly at the threshold; 5/7 is just below it.
    texts += [list("abcdefgh"), list("abcdefg"), list("klmnopqrstu"), list("klmnopqrs")]
    texts += [["One"], ["two", "words"], ["words", "two"], ["TWO", "", "words"]]
    rng.shuffle(texts)
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, texts)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_join_and_groups(
            spark,
            rows,
            brute_force.jaccard_groups(deduplicate_by_id(rows)),
            block_rows=16,
        )


def test_custom_ngram_and_threshold_on_overlapping_sets(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    expected = brute_force.jaccard_groups(dict(rows), 2, Fraction(3, 5))
    assert_join_and_groups(spark, rows, expected, ngram=2, threshold=0.6, block_rows=20)


def test_large_group_replicates_each_row_to_few_tiles(spark, monkeypatch):
    tile_row_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(tiles, bound):
        tile_row_counts.append(tiles.count())
        return original_multiply(tiles, bound)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    words = generate_prose(3, 120)
    texts = [
        [*words[: doc_id % 120], f"edit{doc_id}", *words[doc_id % 120 :]]
        for doc_id in range(2000)
    ]
    groups_df = find_jaccard_groups(
        documents(spark, enumerate(map(" ".join, texts))), block_rows=20
    )
    assert groups_df.filter("component_id = 0").count() == len(texts)
    # Comparing all pairs of the 100+ blocks would replicate each row over 100 times.
    assert sum(tile_row_counts) < 4 * len(texts)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
