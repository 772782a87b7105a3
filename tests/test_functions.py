import csv
import io
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, struct, transform, when

from binatlas import split_lineage, to_number
from binatlas.functions import tsv
from binatlas.functions.numbers import to_bigint
from binatlas.functions.statistics import two_sided_normal_p
from binatlas.functions.time import utc_date
from tests.helpers import settings, table


def evaluate(spark, column_fn, values, value_type="string"):
    df = table(spark, [(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_to_number_accepts_decimal_notation(spark):
    cases = {
        "12": 12,
        " 12 ": 12,
        "+12": 12,
        "-1": -1,
        "12.": 12,
        ".5": 0.5,
        "\x0b1E-2\r": 0.01,
    }
    assert evaluate(spark, to_number, cases) == list(cases.values())


def test_to_number_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "N/A",
        "1d",
        "1_0",
        "1,200",
        "0x1p3",
        "1e999",
        "9" * 400,
    ]
    inputs += ["١٢", "1\N{LINE SEPARATOR}", "1\xa0", "1 2", "1e", "--1", "\x001"]
    assert evaluate(spark, to_number, inputs) == [None] * len(inputs)


def test_to_bigint_truncates_and_returns_null_when_out_of_range(spark):
    values = [1.9, -1.9, 2.0**63, -(2.0**63), math.inf, math.nan]
    assert evaluate(spark, to_bigint, values, "double") == [
        1,
        -1,
        None,
        -(2**63),
        None,
        None,
    ]


def test_split_lineage(spark):
    lineages = {
        "d__D;p__P;c__C;o__O;f__F;g__G;s__G s": ("D", "P", "C", "O", "F", "G", "G s"),
        "g__G;p__P;d__D": ("D", "P", None, None, None, "G", None),
        "d__D;junk;x__X;g__G": ("D", None, None, None, None, "G", None),
        "d__Old;d__New": ("New", None, None, None, None, None, None),
        "g__a__b;s__": (None, None, None, None, None, "a__b", ""),
        " p__X;P__X;sp__X": (None,) * 7,
        "": (None,) * 7,
        None: (None,) * 7,
    }
    assert evaluate(spark, split_lineage, lineages) == list(lineages.values())


@pytest.mark.parametrize(
    "value, value_type", [(7, "int"), (0.5, "double"), (["d__D"], "array<string>")]
)
def test_split_lineage_returns_nulls_for_non_string_types(spark, value, value_type):
    assert evaluate(spark, split_lineage, [value], value_type) == [(None,) * 7]


def test_two_sided_normal_p_is_accurate_in_extreme_tails(spark):
    z_scores = [step / 8 for step in range(-240, 240)]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate(spark, two_sided_normal_p, z_scores, "double")
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_utc_date_ignores_the_session_time_zone(spark):
    instants = [
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates = evaluate(spark, utc_date, instants, "timestamp")
    assert dates == [date(2025, 1, 1), date(1969, 12, 31)]


def parse_with_csv_module(text):
    """Return the fields of each non-blank TSV record, or None if a quote is unclosed."""
    lines = io.StringIO(text + "\nend", newline="\n").readlines()
    reader = csv.reader(lines, delimiter="\t")
    records = []
    start = 0
    for record in reader:
        if "".join(lines[start : reader.line_num]).strip(" \r\n"):
            records.append(record)
        start = reader.line_num
    return records[:-1] if records[-1] == ["end"] else None


def test_tsv_expressions_match_csv_module(spark):
    rng = random.Random(1)
    tokens = ["a", "é", " ", "\t", "\t", '"', '""', "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    texts.append('"' + 'long ""field""\n' * 5000 + '"\tx')

    def parse_tsv(text):
        records = tsv.records(text)
        result = struct(
            transform(records, tsv.fields), transform(records, tsv.field_count)
        )
        return when(~tsv.has_unclosed_quote(text), result)

    for text, parsed in zip(texts, evaluate(spark, parse_tsv, texts)):
        expected = parse_with_csv_module(text)
        assert parsed == (
            None if expected is None else (expected, [*map(len, expected)])
        ), text
