"""Test stored token IDs against the tokenizers library."""

import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from binatlas.llm.perfect_hash import PerfectHash
from binatlas.llm.queries import WORD_TOKENIZER
from binatlas.llm.segments import get_tokenizer_path
from binatlas.llm.text_encoder import TextEncoder
from binatlas.llm.token_store import TokenStore, write_token_store
from tests.helpers import assert_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    documents,
    generate_prose,
    with_edge_case_ids,
)

FRAGMENTS = [
    *" \n\x0b\x1c.,'!#sÉß×÷µªΣ7",
    "'ll",
    "Word",
    "<|endoftext|>",
    "\N{COMBINING TILDE}",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_segmented_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.arange(count) * 50 - 1000
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) < 3.5 * count + 200


def test_store_writes_tokens_in_key_order_and_supports_lookup_by_key(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    path = tmp_path / "a store [1]"
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(generate_prose(seed, seed)) for seed in range(1, 80)),
        ]
    )
    write_token_store(
        documents(spark, rows), path, tokenizer_path, 2, index_part_keys=10
    )
    # Simulate a partial file left by a lost executor.
    (path / "tokens" / "part-0000000-unfinished.bin").write_bytes(b"junk")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    store = TokenStore.open(spark, path)
    expected, token_stream = {}, []
    for doc_id, text in deduplicate_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected[doc_id] = (
            doc_id,
            len(token_stream),
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        token_stream += ids
        assert store.get(doc_id).tolist() == ids
    shards = [np.fromfile(path / name, "<u2") for name, _ in store.shards if name]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == token_stream
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1200))

    keys_df = table(spark, zip([*expected, 5, None, 999]), "doc_id long")
    assert_rows(store.fetch(keys_df), [*expected.values(), expected[5]])
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), path, tokenizer_path, 2)
