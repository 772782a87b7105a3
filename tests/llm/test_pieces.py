"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from binatlas.llm import pieces, segments
from binatlas.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from binatlas.llm.prefix_table import PrefixTableEncoder
from binatlas.llm.queries import PIECE_MODEL_FILE_NAME
from tests.helpers import assert_rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_edge_case_ids

FRAGMENTS = [*" ▁\n\r=", "    ", " " * 13, "<s>", "<0x41>", "in", "tion", "ing", "--"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return segments.get_tokenizer_path(PIECE_MODEL_FILE_NAME)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(Path(model_path).read_bytes())


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_naive_bpe_for_random_ranks_with_ties(seed):
    rng = random.Random(seed)
    tokens = [
        "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
    ]
    ranks = {token: rng.randrange(6) for token in rng.sample(tokens, 16)}
    encoder = PrefixTableEncoder(ranks)
    for _ in range(30):
        symbols = rng.choices("abab.", k=rng.randrange(25))
        text = "".join(symbols)
        while merges := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        assert encoder.tokens(text) == symbols


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1))
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    encoded = codec.encode(pa.array(texts), add_bos=True, add_eos=True)
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        library.decode(ids) for ids in expected
    ]


def test_encodes_concatenated_pieces_and_repeated_spaces_with_small_cache(
    model_path, library, monkeypatch
):
    monkeypatch.setattr(pieces, "CACHED_SEGMENTS", 50)
    monkeypatch.setattr(PrefixTableEncoder, "CACHED_PAIRS", 5000)
    rng = random.Random(0)
    codec = PieceCodec(Path(model_path).read_bytes())
    texts = ["a" + " " * num_spaces + "b" for num_spaces in range(70)]
    texts += [library.decode(rng.sample(range(259, 32_000), 40)) for _ in range(200)]
    for batch in (texts[:150], texts[100:]):
        assert codec.encode(pa.array(batch)).to_pylist() == library.encode(batch)


def test_decode_matches_sentencepiece_for_non_canonical_id_sequences(codec, library):
    id_sequences = [
        [],
        [0],
        [1, 2],
        [0, 272],
        [1, 28705, 272],
        [35, 272],
        [229, 133],
        [198, 172, 258, 272],
    ]
    decoded = codec.decode(pa.array([[5], *id_sequences], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_sequences]


def test_every_row_is_encoded_and_decoded(spark, model_path, library):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_rows(encode_pieces(documents(spark, rows), model_path), expected)
    encoded_df = table(
        spark, [*expected, (8, None), (9, [None])], "doc_id long, ids array<long>"
    )
    expected_texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows(
        decode_pieces(encoded_df, model_path), [*expected_texts, (8, ""), (9, "")]
    )
