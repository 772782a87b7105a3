"""Tests comparing seeded tiling against brute-force greedy tiling over all pairs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from binatlas.llm import decontamination
from binatlas.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from binatlas.llm.tiling import Tile, find_greedy_tiles
from tests.helpers import assert_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    with_edge_case_ids,
)

BENCHMARK_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(-1, 1), max_size=25)


@settings(deadline=None, database=None, max_examples=200)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_running_karp_rabin_matches_brute_force_tiling(item, text, min_match):
    assert find_greedy_tiles(item, text, min_match) == brute_force.greedy_tiles(
        item, text, min_match
    )


def test_finds_all_overlaps_when_filters_are_saturated(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_CELLS", 4)
    rng = random.Random(0)
    items = [rng.choices("abcde", k=rng.randrange(2, 14)) for _ in range(12)]
    texts = [rng.choices("abcde", k=rng.randrange(40)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = [
                Tile(*tile)._asdict()
                for tile in brute_force.greedy_tiles(item, text, 3)
            ]
            if (coverage := sum(tile["length"] for tile in tiles) / len(item)) >= 0.6:
                expected.append((doc_id, item_id, coverage, tiles))
    benchmark = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    corpus = documents(spark, enumerate(map(" ".join, texts)))
    assert len(expected) > 10
    assert_rows(find_benchmark_overlaps(corpus, benchmark, 3, 0.6), expected)


def test_flags_reordered_items_but_not_common_phrases(spark):
    item = "Which of the following is true? Émile's cat has nine lives. Dogs have only one life."
    null_id_item = "one two three four five six seven eight"
    items = [
        (7, item),
        (3, item),
        (None, null_id_item),
        (4, None),
        (5, "too short"),
        (6, "again " * 9),
    ]
    texts = [
        "Which of the following is true of whales?",
        "DOGS HAVE ONLY ONE LIFE — but émile’s cat has nine lives; which of the following is true",
        "five six seven eight, nine",
    ]
    corpus = documents(spark, with_edge_case_ids([*EDGE_CASE_TEXTS, *texts]))
    benchmark = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    overlaps = find_benchmark_overlaps(corpus, benchmark)
    expected_clean = [(doc_id, False, 0, None, None) for doc_id in (*range(-2, 5), 6)]
    expected_flagged = [
        (5, True, 1, 6, 1.0),
        (7, True, 1, 3, 1.0),
        (8, True, 1, None, 0.5),
    ]
    assert_rows(flag_contaminated(corpus, overlaps), expected_clean + expected_flagged)
