"""End-to-end tests for jobs that read input files and write output files."""

import io

import pandas as pd
import pytest

from binatlas import Delivery, audit_read_sets, run_mag_table_job
from binatlas.cli import main
from binatlas.jobs.abundance_matrix import export_abundance_matrix
from binatlas.jobs.mag_table import build_delivery_catalog, save_mag_table
from binatlas.operators.catalog import MAG_COLUMNS
from binatlas.operators.read_sets import retry_list
from binatlas.plans.community import phylum_abundance_matrix
from binatlas.sources.inventory import list_read_files
from tests.helpers import assert_rows, settings, table, write_delivery, write_files

LINEAGE = "d__D;p__P;c__C;o__O;f__F;g__G;s__"
TAXONOMY_HEADER = (
    "user_genome\tclassification\tclosest_genome_reference\tclosest_genome_ani\n"
)
FILES = {
    "a/NA_DASTool_contig2bin.tsv": "c1\tbin.2\nc2\tbin.10\nc9\tunscored\n",
    "a/NA_DASTool_summary.tsv": "bin\tbin_score\nbin.2\t0.5\nbin.10\t0.6\nbin.2\t0.9\n",
    "a/NA_coverage.tsv": "#rname\tendpos\tnumreads\nc1\t100\t10\nc2\t200\t20\nc9\t5\t60\n",
    "a/gtdbtk.bac120.summary.tsv": TAXONOMY_HEADER
    + "".join(
        f"{name}\t{LINEAGE}\tK\t97\n"
        for name in ("bin.2", "bin.10", "Bin.3", "unscored")
    ),
    "b/B_DASTool_contig2bin.tsv": "c3\tBin.3\n",
    "b/B_DASTool_summary.tsv": "bin\tbin_score\nBin.3\t0.7\nunscored\t1\n",
    "b/B_coverage.tsv": "#rname\tendpos\tnumreads\nc3\t300\t100\n",
}
MANIFEST_LINES = [
    (sample, stage, folder)
    for sample, folder in (("NA", "a"), ("B", "b"))
    for stage in ("BINNING", "COVERAGE", "GTDBTK")
]


def read_part_files(folder):
    part_files = sorted(folder.glob("part-*"))
    return pd.concat(
        pd.read_csv(path, sep="\t", keep_default_na=False) for path in part_files
    )


def test_build_writes_single_sorted_file_and_overwrites_on_rerun(spark, tmp_path):
    manifest_path, root = write_delivery(tmp_path, MANIFEST_LINES, FILES)
    output_dir = tmp_path / "new" / "out [1]"
    for options in (["--per-sample"], []):
        main(
            [
                "build",
                manifest_path,
                str(output_dir),
                "--root",
                root,
                "--single-file",
                *options,
            ]
        )
    assert (output_dir / "MAG_table.csv").read_text().splitlines() == [
        "\t".join(MAG_COLUMNS),
        "Bin.3\t300\t0.7\t0.5\tD\tP\tC\tO\tF\tG\t\tK\t97.0",
        "bin.10\t200\t0.6\t0.1\tD\tP\tC\tO\tF\tG\t\tK\t97.0",
        "bin.2\t100\t0.5\t0.1\tD\tP\tC\tO\tF\tG\t\tK\t97.0",
    ]
    rejected = pd.read_parquet(output_dir / "rejected_mags.parquet")
    assert rejected[["mag_id", "missing_columns"]].values.tolist() == [
        ["unscored", "bin_score"]
    ]
    statuses = pd.read_parquet(output_dir / "file_audit.parquet").status
    assert statuses.value_counts().to_dict() == {"ok": 7, "missing": 1}


def test_per_sample_abundance_preserves_types_in_parquet(spark, tmp_path):
    manifest_path, root = write_delivery(tmp_path, MANIFEST_LINES, FILES)
    saved_df = run_mag_table_job(
        spark, manifest_path, tmp_path / "out", "parquet", True, root=root
    )
    assert "MAG_table.parquet" in saved_df.inputFiles()[0]
    assert_rows(
        saved_df.select("mag_id", "relative_abundance", "Species"),
        [("Bin.3", 1.0, ""), ("bin.10", 0.2, ""), ("bin.2", 0.2, "")],
    )


def test_sample_id_column_in_any_coverage_file_switches_abundance_formula(
    spark, tmp_path
):
    overrides = {
        "b/B_coverage.tsv": "rname\tendpos\tnumreads\t#sample_id\nc3\t300\t100\tX\n"
    }
    delivery = Delivery.open(
        spark, *write_delivery(tmp_path, MANIFEST_LINES, FILES | overrides)
    )
    mag_df = build_delivery_catalog(delivery).table
    assert_rows(mag_df.select("mag_id", "relative_abundance"), [("Bin.3", 1.0)])


def test_mag_table_is_saved_as_sorted_part_files(spark, tmp_path):
    catalog = build_delivery_catalog(
        Delivery.open(spark, *write_delivery(tmp_path, MANIFEST_LINES, FILES))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        save_mag_table(catalog, tmp_path)
        save_mag_table(catalog, tmp_path)
    with pytest.raises(ValueError, match="is a folder"):
        save_mag_table(catalog, tmp_path, single_file=True)
    assert len(list(tmp_path.glob("MAG_table.csv/part-*"))) > 1
    assert list(read_part_files(tmp_path / "MAG_table.csv").mag_id) == [
        "Bin.3",
        "bin.10",
        "bin.2",
    ]


def test_unknown_output_format_fails_fast(spark):
    with pytest.raises(ValueError, match="pickle"):
        run_mag_table_job(spark, "unread.csv", "unwritten", "pickle")


def test_read_audit_writes_layouts_report_and_reusable_retry_list(spark, tmp_path):
    file_names = ["P_1.fastq", "deep/P_2.fastq", "P.fastq", "S.fastq", "L_1.fastq"]
    write_files(
        tmp_path / "reads", {**dict.fromkeys(file_names, "data"), "E.fastq": ""}
    )
    (tmp_path / "runs.txt").write_bytes(b"# wanted\nL\r\n\n P \nE\nS\nL\nbeyond")
    reads, first, second = (
        str(tmp_path / name) for name in ("reads", "first", "second")
    )

    main(
        [
            "audit-reads",
            str(tmp_path / "runs.txt"),
            reads,
            first,
            "--limit",
            "5",
            "--target",
            "t",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{first}/read_layout.parquet").drop("status"),
        [
            (2, "L", "none", None, None),
            (4, "P", "paired", "t/P/P_1.fastq.gz", "t/P/P_2.fastq.gz"),
            (5, "E", "none", None, None),
            (6, "S", "single", "t/S/S.fastq.gz", None),
            (7, "L", "none", None, None),
        ],
    )
    assert read_part_files(
        tmp_path / "first" / "accession_report.tsv"
    ).values.tolist() == [
        ["success", 1, "P", 2],
        ["success", 2, "S", 2],
        ["failed", 1, "L", 3],
        ["failed", 2, "E", 3],
        ["failed", 3, "L", 3],
    ]

    main(["audit-reads", f"{first}/retry_list.txt", reads, second])
    assert read_part_files(
        tmp_path / "second" / "accession_report.tsv"
    ).values.tolist() == [
        ["success", 0, "", 0],
        ["failed", 1, "L", 2],
        ["failed", 2, "E", 2],
    ]


def test_missing_or_empty_accession_list_raises(spark, tmp_path):
    files_df = table(spark, [], "file_name string, size_bytes bigint")
    with pytest.raises(FileNotFoundError, match="runs.txt"):
        audit_read_sets(spark, tmp_path / "runs.txt", files_df)
    (tmp_path / "runs.txt").touch()
    with pytest.raises(SystemExit, match="runs.txt is empty"):
        main(
            [
                "audit-reads",
                str(tmp_path / "runs.txt"),
                str(tmp_path),
                str(tmp_path / "out"),
            ]
        )


def test_cli_runs_builtin_query(spark, awkward_dir, tmp_path):
    main(["query", "genome_size", awkward_dir, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "genome_size.parquet")) == 15


def test_abundance_matrix_has_one_column_per_exact_taxon_name(
    spark, awkward_dir, tmp_path
):
    phylum_abundance_matrix(spark, awkward_dir, tmp_path)
    part_files = sorted(tmp_path.glob("phylum_abundance.tsv/part-*"))
    text = "".join(path.read_text() for path in part_files)
    matrix = pd.read_csv(io.StringIO(text), sep="\t", index_col="sample_id")
    assert list(matrix.columns) == ["p__", "p__ ", "p__Alpha", 'p__a.b`"\t', "p__alpha"]
    assert list(matrix.sum(axis=1)) == pytest.approx([1] * len(matrix))


def test_abundance_matrix_supports_high_taxon_cardinality(spark, tmp_path):
    columns = "string(id % 2) AS sample_id", "string(id) AS taxon", "1D AS share"
    profile = spark.range(12_000).selectExpr(*columns)
    cells_df = export_abundance_matrix(profile, "Species", tmp_path)
    expected_share_sql = "int(int(substr(column_name, 4)) % 2 = int(sample_id))"
    assert (
        cells_df.count()
        == cells_df.where(f"share = {expected_share_sql}").count()
        == 24_000
    )


def test_empty_and_underscore_prefixed_read_files_are_listed(spark, tmp_path):
    write_files(tmp_path, {"_a/b [1]/_U.fastq": "data", "E.fastq": ""})
    accessions_df = table(
        spark, enumerate(["_U", "E", "N"]), "line_no long, accession string"
    )
    retries_df = retry_list(accessions_df, list_read_files(spark, tmp_path))
    assert_rows(
        retries_df.select("accession", "reason"),
        [("E", "empty_files"), ("N", "no_files")],
    )


@pytest.mark.parametrize(
    "query, product",
    [
        ("study_catalog_export", "MAG_table_by_study.parquet/study_id=*"),
        ("taxonomy_history", "taxonomy_history.parquet"),
        ("current_taxonomy", "current_taxonomy/*"),
        ("coverage_latest_upsert", "latest_coverage/*"),
    ],
)
def test_query_writes_to_output_directory(spark, awkward_dir, tmp_path, query, product):
    main(["query", query, awkward_dir, "--output", str(tmp_path)])
    assert list(tmp_path.glob(f"{product}/part-*"))
