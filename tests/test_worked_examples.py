"""Check predefined queries against hand-computed results, independently of their reference SQL."""

import math
from datetime import UTC, datetime

import pytest

from binatlas.plans import bins, catalog, delivery, read_sets, taxonomy
from tests.awkward_tables import COLUMNS, write_tables
from tests.helpers import assert_rows, rows_of

LINEAGE = "d__D;p__P;c__C;o__O;f__F;g__G;s__S"
COVERAGE_COLUMNS = "sample_id rname endpos covbases meandepth"
TAXONOMY_COLUMNS = (
    "user_genome classification closest_genome_reference closest_genome_ani"
)


def start_of_year(year: int) -> datetime:
    return datetime(year, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes tables as `(column names, rows)`, with `written_at` as a year."""

    def run_query(query, **table_specs):
        tables = {name: [] for name in COLUMNS}
        for name, (columns, rows) in table_specs.items():
            for line_no, row in enumerate(rows, 1):
                values = {"line_id": line_no, "line_no": line_no} | dict(
                    zip(columns.split(), row)
                )
                values["written_at"] = start_of_year(
                    values.get("written_at", 2024)
                ).replace(tzinfo=UTC)
                tables[name].append(
                    [values.get(column) for column in COLUMNS[name].split()]
                )
        return query(spark, write_tables(tmp_path, tables))

    return run_query


def genomes(*names):
    """Build input tables with one complete genome per name, each with one contig and ten reads."""
    coverage_rows = [("S", n, "9", "10") for n in names]
    return {
        "contig_coverage": ("sample_id rname endpos numreads", coverage_rows),
        "contig_bins": ("sample_id contig bin", [("S", n, n) for n in names]),
        "bin_summaries": ("bin bin_score", [(n, "0.5") for n in names]),
        "genome_taxonomy": (TAXONOMY_COLUMNS, [(n, LINEAGE, "K", "99") for n in names]),
    }


def test_genomes_are_ordered_by_code_point(run):
    ordered = run(
        catalog.ordered_mag_table, **genomes("é", "b.2", "z", "b.10", "B", "a", "b.1")
    )
    assert [row[0] for row in rows_of(ordered)] == [
        "B",
        "a",
        "b.1",
        "b.10",
        "b.2",
        "z",
        "é",
    ]


def test_catalog_changes(run):
    tables = genomes("same", "longer", "renamed", "new")
    updates = {
        "contig_coverage": [("S", "longer", "20", "40", 2025)],
        "genome_taxonomy": [
            (name, f"{LINEAGE}2", "K", "99", 2025) for name in ("renamed", "new")
        ],
    }
    tables["genome_taxonomy"][1].pop()
    for name, rows in updates.items():
        tables[name] = f"{tables[name][0]} written_at", tables[name][1] + rows
    assert_rows(
        run(catalog.catalog_changes, **tables),
        [
            ("same", "same", False, False, False, 1 / 4, 1 / 8),
            ("longer", "changed", True, False, False, 1 / 4, 5 / 8),
            ("renamed", "changed", False, False, True, 1 / 4, 1 / 8),
            ("new", "added", None, None, None, None, 1 / 8),
        ],
    )


def test_study_progress(run):
    tables = genomes("finished")
    tables["contig_bins"][1].append(("T", "c", "unfinished"))
    samples = [("S", "A", "R1"), ("T", "A", "R2"), ("U", "", None)]
    files = [("R1_1.fastq", 5), ("R1_2.fastq", 0), ("R2.fastq", 5)]
    progress = run(
        catalog.study_progress,
        sample_registry=("sample_id study_id run_accession", samples),
        read_files=("file_name size_bytes", files),
        **tables,
    )
    assert_rows(progress, [("A", 2, 1, 1, 2, 1), ("unknown", 1, 0, 0, 0, 0)])


def test_taxonomy_history(run):
    rows = [("g", "A", 2023), ("g", "A", 2020), ("g", "A", 2021), ("g", None, 2022)]
    classifications = "user_genome classification written_at", [
        *rows,
        (None, "A", 2020),
    ]
    assert_rows(
        run(taxonomy.taxonomy_history, genome_taxonomy=classifications),
        [
            ("g", 1, "A", start_of_year(2020), start_of_year(2022), 2),
            ("g", 2, None, start_of_year(2022), start_of_year(2023), 1),
            ("g", 3, "A", start_of_year(2023), None, 1),
        ],
    )


def test_related_reference_hits(run):
    related_refs = "B, s, 95, 97, 1; A, s, 95, 97, 1;K, s, 95, 98, 1; C, s, 95, N/A, 1; D, s, 95, 90"
    classifications = [
        ("g", "", "old", "100", None),
        ("g", "", "K", "96", related_refs),
    ]
    columns = f"{TAXONOMY_COLUMNS} other_related_references"
    hits = run(
        taxonomy.related_reference_hits, genome_taxonomy=(columns, classifications)
    )
    assert_rows(hits, [("g", "K", 98.0, 1), ("g", "A", 97.0, 2), ("g", "B", 97.0, 3)])


def test_assembly_stats(run):
    lengths = zip("aabcdef", ["40", "5", "20.9", "20", "20", "20", "x"])
    assignments = [(contig, "bin") for contig in "aabcdef"]
    stats = run(
        bins.bin_assembly_stats,
        contig_coverage=("rname endpos", lengths),
        contig_bins=("contig bin", assignments),
    )
    assert_rows(stats, [("bin", 5, 120, 40, 20, 2)])


def test_depth_and_breadth_use_latest_run_and_lower_median(run):
    rows = [("S", "a", "100", "0", "50"), ("S", "a", "100", "100", "8")]
    rows += [("S", "b", "300", "100", "4"), ("S", "c", "0", "0", "99")]
    depths = run(
        bins.bin_depth_breadth,
        contig_coverage=(COVERAGE_COLUMNS, rows),
        contig_bins=("contig bin", [(contig, "bin") for contig in "abc"]),
    )
    assert_rows(depths, [("S", "bin", 2, 5.0, 4.0, 0.5)])


def test_contig_is_outlier_when_depth_deviates_in_most_samples(run):
    depths = dict.fromkeys("abc", "10 10 10") | {"edge": "20 5 99", "off": "21 4 10"}
    rows = [
        (str(sample), contig, "1", "1", depth)
        for contig in depths
        for sample, depth in enumerate(depths[contig].split())
    ]
    assignments = "contig bin", [(contig, "bin") for contig in depths]
    outliers = run(
        bins.contig_depth_outliers,
        contig_coverage=(COVERAGE_COLUMNS, rows),
        contig_bins=assignments,
    )
    assert_rows(outliers, [("bin", "off", 3, 2)])


def test_unassigned_contig_candidates_require_depth_correlation_across_five_samples(
    run,
):
    log_depths = {
        "binned": [1, 2, 3, 4, 5],
        "doubled": [2, 4, 6, 8, 10],
        "close": [1, 2, 3, 4, 6],
    }
    log_depths |= {"loose": [2, 1, 3, 4, 5], "flat": [3] * 5, "brief": [1, 2, 3, 4]}
    rows = [
        (str(sample), contig, "1", "1", repr(math.expm1(log_depth)))
        for contig in log_depths
        for sample, log_depth in enumerate(log_depths[contig])
    ]
    candidates = run(
        bins.unassigned_contig_candidates,
        contig_coverage=(COVERAGE_COLUMNS, rows),
        contig_bins=("contig bin", [("binned", "bin")]),
    )
    assert_rows(
        candidates,
        [("doubled", "bin", 5, 1.0), ("close", "bin", 5, 12 / math.sqrt(148))],
    )


def test_shared_reads_are_reassigned_in_proportion_to_unique_reads(run):
    reads = [("S", "a", "30"), ("S", "b", "10"), ("S", "both", "40")]
    assignments = [("a", "A"), ("b", "B"), ("both", "A"), ("both", "B")]
    # Bin A starts at 50 reads and converges to 60, halving the error in each of the 20 iterations.
    reads_a = 60 - 10 / 2**20
    result = run(
        bins.shared_read_reassignment,
        contig_coverage=("sample_id rname numreads", reads),
        contig_bins=("contig bin", assignments),
    )
    assert_rows(
        result,
        [
            ("S", "A", 30.0, reads_a, reads_a / 80),
            ("S", "B", 10.0, 80 - reads_a, 1 - reads_a / 80),
        ],
    )


def test_unclaimed_read_files(run):
    files = [
        ("P_1.fastq", 5),
        ("P_2.fastq", 5),
        ("P.fastq", 3),
        ("L_1.fastq", 0),
        ("L_1.fastq", 4),
    ]
    unclaimed = run(
        read_sets.unclaimed_read_files,
        accession_lines=("line_text", [("P",), ("L",), ("#X",)]),
        read_files=("file_name size_bytes", [*files, ("L_2.fastq", 0), ("X.fastq", 7)]),
    )
    assert_rows(
        unclaimed,
        [
            ("P.fastq", 3, "superseded"),
            ("L_1.fastq", 4, "lone_mate"),
            ("L_2.fastq", 0, "empty"),
            ("X.fastq", 7, "unlisted"),
        ],
    )


def test_manifest_validation(run):
    lines = [
        ("A", "S", "COVERAGE", "f"),
        ("A", "S", "COVERAGE", "f/"),
        ("A", "T", "GTDBTK", "g"),
        ("B", "T", "gtdbtk", "g"),
        ("", None, "GTDBTK", "g"),
        ("A", "U", "BINNING", ""),
    ]
    manifest = "study_id sample_id stage folder", lines
    assert_rows(
        run(delivery.manifest_validation, sample_manifest=manifest),
        [(2, "repeated"), (3, "two_studies"), (4, "two_studies"), (4, "unknown_stage")]
        + [
            (5, "blank_study"),
            (5, "blank_sample"),
            (5, "shared_folder"),
            (6, "blank_folder"),
        ],
    )
