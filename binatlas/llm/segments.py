"""Encode texts by segment, caching the results to avoid re-encoding frequent words."""

import os
from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from binatlas.llm.batches import build_list_array, lengths_to_offsets

# Longer segments are not worth caching.
MAX_CACHED_SEGMENT_BYTES = 64

Encoder = TypeVar("Encoder")


def get_tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


class WorkerSingleton(Generic[Encoder]):
    """Builds an encoder once per Python worker, so that its cache is reused across tasks.

    A worker keeps its own copy of a broadcast value for as long as it runs tasks that use it.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Encoder]):
        self._holder = spark.sparkContext.broadcast([])
        self._build = factory

    def get(self) -> Encoder:
        if not self._holder.value:
            self._holder.value.append(self._build())
        return self._holder.value[0]


class CachedSegmentEncoder:
    """A bounded cache around `encode_fn`, which returns each segment's ids as packed int32s."""

    def __init__(
        self, encode_fn: Callable[[list[str]], list[bytes]], capacity: int = 500_000
    ):
        self._encode, self._capacity = encode_fn, capacity
        self._cache: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in `data`.

        `split_mask` marks the bytes that start a segment. No token may cross a segment boundary.
        """
        split_mask = np.append(split_mask, True)
        split_mask[text_offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        )
        dict_array = segments.dictionary_encode()

        encodings = self._look_up(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, encodings), np.int64, len(encodings)) // 4
        dict_token_ids = build_list_array(
            lengths_to_offsets(lengths), np.frombuffer(b"".join(encodings), np.int32)
        )
        token_ids = dict_token_ids.take(dict_array.indices)
        offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        return build_list_array(offsets, token_ids.values)

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        cache = self._cache
        if len(cache) > self._capacity:
            # Frequent segments tend to be cached first, so evict the newer half.
            for _ in range(len(cache) // 2):
                cache.popitem()
        encodings = list(map(cache.get, segments))
        misses = [index for index, encoding in enumerate(encodings) if encoding is None]
        for index, encoding in zip(
            misses, self._encode([segments[i].decode() for i in misses])
        ):
            encodings[index] = encoding
            if len(segments[index]) <= MAX_CACHED_SEGMENT_BYTES:
                cache[segments[index]] = encoding
        return encodings
