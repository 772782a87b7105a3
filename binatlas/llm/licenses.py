"""License notice detection, for filtering the documents of a corpus by license."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, size, when

from binatlas.llm.batches import build_list_array, map_text_batches
from binatlas.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from binatlas.llm.tables import select_texts
from binatlas.llm.token_automaton import TokenAutomaton
from binatlas.llm.words import ALPHANUMERIC_TABLE, Words

NOTICE_SCORE, MENTION_SCORE = 1.0, 0.5

_MATCHES_SCHEMA = """doc_id long, n_words long,
    matches array<struct<label: string, is_notice: boolean, start: long, end: long>>"""


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[LicenseTemplate] = NOTICE_TEMPLATES,
    mentions: Sequence[LicenseTemplate] = MENTION_TEMPLATES,
) -> DataFrame:
    """Match each document against license templates in a single pass, without a shuffle.

    A passage matches when its words equal the template's required text; optional regions may be
    omitted and variables substituted. Words are runs of ASCII alphanumeric or non-ASCII
    characters, with A-Z lowercased.

    Returns one row per input row: `doc_id`, `n_words`, `matches` (label, whether it is a notice or
    only a mention, and the zero-based, end-exclusive word range) and `score`, which is 1 for a
    notice, 0.5 for mentions only and 0 otherwise. All overlapping matches are returned. Null and
    empty texts have no words; null ids and duplicate rows pass through; other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    templates = [*notices, *mentions]
    automaton = TokenAutomaton([template.markup for template in templates])
    labels = pa.array([t.label for t in templates], pa.string())
    notice_count = len(notices)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
        row_indices, template_indices, starts, ends = (
            np.array([*automaton.find(words)], np.int64).reshape(-1, 4).T
        )
        matches = pa.StructArray.from_arrays(
            [
                labels.take(template_indices),
                template_indices < notice_count,
                starts,
                ends,
            ],
            names=["label", "is_notice", "start", "end"],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "matches": build_list_array(
                np.searchsorted(row_indices, np.arange(len(batch) + 1)), matches
            ),
        }

    score = (
        when(array_contains("matches.is_notice", True), NOTICE_SCORE)
        .when(size("matches") > 0, MENTION_SCORE)
        .otherwise(0.0)
    )
    return map_text_batches(
        select_texts(documents), scan_batch, _MATCHES_SCHEMA
    ).withColumn("score", score)
