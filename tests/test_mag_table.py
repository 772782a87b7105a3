"""Tests for build_mag_table, using inputs small enough to verify by hand."""

import logging

import pytest

from binatlas import build_mag_table
from binatlas.operators.catalog import MAG_COLUMNS
from tests.helpers import assert_rows, rows_of, table

LINEAGE = "d__D;p__P;c__C;o__O;f__F;g__G;s__S"
COVERAGE = [
    ("S1", "c1", "100", "10"),
    ("S1", "c2", "200", "30"),
    ("S1", "c3", "400", "60"),
    ("S1", "unbinned", "50", "900"),
    ("S2", "c1", "120", "40"),
    ("S2", "c3", "400", "10"),
]
BINNING = [("c1", "bin1", "0.5"), ("c2", "bin1", "0.5"), ("c3", "bin2", "0.8")]
TAXONOMY = [("bin1", LINEAGE, "K1", "95.5"), ("bin2", LINEAGE, "K2", "99")]


@pytest.fixture
def inputs(spark):
    def make_inputs(coverage=COVERAGE, binning=BINNING, taxonomy=TAXONOMY):
        headers = [
            "sample_id rname endpos numreads",
            "contig bin bin_score",
            "user_genome classification closest_genome_reference closest_genome_ani",
        ]
        return [
            table(spark, rows, ", ".join(f"{name} string" for name in header.split()))
            for rows, header in zip([coverage, binning, taxonomy], headers)
        ]

    return make_inputs


def build_mag_metrics(*tables):
    return build_mag_table(*tables).select(
        "mag_id", "genome_size", "relative_abundance"
    )


def test_relative_abundance_of_binned_reads_is_summed_across_samples(inputs):
    result = build_mag_table(*inputs())
    assert result.columns == list(MAG_COLUMNS)
    assert_rows(
        result,
        [
            ("bin1", 320, 0.5, 1.2, *"DPCOFGS", "K1", 95.5),
            ("bin2", 400, 0.8, 0.8, *"DPCOFGS", "K2", 99.0),
        ],
    )


def test_reads_are_pooled_without_exact_sample_id_column(inputs):
    coverage, *other_tables = inputs()
    result = build_mag_metrics(
        coverage.withColumnRenamed("sample_id", "Sample_ID"), *other_tables
    )
    assert_rows(result, [("bin1", 320, 80 / 150), ("bin2", 400, 70 / 150)])


def test_duplicate_assignment_doubles_reads_but_not_length(inputs):
    coverage, *other_tables = inputs(binning=BINNING + BINNING[:1])
    result = build_mag_metrics(coverage.drop("sample_id"), *other_tables)
    assert_rows(result, [("bin1", 320, 0.65), ("bin2", 400, 0.35)])


def test_accepts_numeric_columns_and_hash_prefixed_headers(inputs):
    coverage, binning, taxonomy = inputs()
    typed_df = coverage.selectExpr(
        "sample_id", "rname AS `#rname`", "int(endpos) AS `##endpos`", "float(numreads)"
    )
    result = build_mag_metrics(
        typed_df, binning.selectExpr("contig", "bin", "7 AS bin_score"), taxonomy
    )
    assert_rows(result, [("bin1", 320, 1.2), ("bin2", 400, 0.8)])


def test_bin_without_valid_lengths_has_zero_genome_size(inputs):
    coverage = [
        (s, c, "bad" if c == "c3" else end, reads) for s, c, end, reads in COVERAGE
    ]
    assert_rows(
        build_mag_metrics(*inputs(coverage)), [("bin1", 320, 1.2), ("bin2", 0, 0.8)]
    )


@pytest.mark.parametrize("sample, reads", [("S2", "0"), (None, "40")])
def test_rows_with_zero_reads_or_null_sample_only_affect_genome_size(
    inputs, sample, reads
):
    coverage = [*COVERAGE[:4], (sample, "c1", "120", reads)]
    assert_rows(
        build_mag_metrics(*inputs(coverage)), [("bin1", 320, 0.4), ("bin2", 400, 0.6)]
    )


def test_pooled_result_is_empty_when_total_reads_are_zero(inputs):
    coverage, *other_tables = inputs([(*row[:3], "0") for row in COVERAGE])
    assert_rows(build_mag_metrics(coverage.drop("sample_id"), *other_tables), [])


def test_bin_with_null_first_score_is_dropped_but_counts_toward_total_reads(inputs):
    binning = [("c1", "bin1", None), *BINNING[1:]]
    assert_rows(build_mag_metrics(*inputs(binning=binning)), [("bin2", 400, 0.8)])


def test_score_order_determines_first_score(inputs):
    tables = inputs(binning=[("c2", "bin1", "0.2"), ("c1", "bin1", "0.1")])
    assert rows_of(
        build_mag_table(*tables, score_order=["contig"]).select("bin_score")
    ) == [(0.1,)]


def test_keeps_genome_with_empty_rank_and_drops_genome_with_missing_rank(inputs):
    taxonomy = [("bin1", LINEAGE[:-1], "K1", "95"), ("bin2", LINEAGE[:-5], "K2", "95")]
    result = build_mag_table(*inputs(taxonomy=taxonomy))
    assert_rows(result.select("mag_id", "Species"), [("bin1", "")])


def test_duplicate_classification_produces_duplicate_rows(inputs):
    result = build_mag_metrics(*inputs(taxonomy=TAXONOMY + TAXONOMY[:1]))
    assert_rows(result, [("bin1", 320, 1.2), ("bin1", 320, 1.2), ("bin2", 400, 0.8)])


def test_dropped_rows_are_logged(inputs, caplog):
    with caplog.at_level(logging.INFO, "binatlas"):
        result = build_mag_metrics(
            *inputs(taxonomy=[("bin1", LINEAGE, "K1", "high"), TAXONOMY[1]])
        )
    assert_rows(result, [("bin2", 400, 0.8)])
    assert "Dropped 1 of 2 genome rows" in caplog.text


def test_missing_score_column_or_empty_inputs_return_empty_table(inputs):
    coverage, binning, taxonomy = inputs()
    for tables in ([coverage, binning.drop("bin_score"), taxonomy], inputs([], [], [])):
        result = build_mag_table(*tables)
        assert (result.columns, result.count()) == (list(MAG_COLUMNS), 0)


@pytest.mark.parametrize("column", ["rname", "numreads", "contig", "classification"])
def test_missing_required_column_raises_with_column_name(inputs, column):
    with pytest.raises(ValueError, match=f"lacks .*'{column}'"):
        build_mag_table(*[df.drop(column) for df in inputs()])
