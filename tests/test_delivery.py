"""Tests for loading deliveries from disk. All files, including corrupt ones, are synthetic."""

import io
import posixpath
import random
from itertools import product
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from binatlas import (
    Delivery,
    load_binning,
    load_coverage,
    load_taxonomy,
)
from binatlas.functions.text import normalize_path
from binatlas.sources.delivery import OTHER_COLUMNS, PROVENANCE_COLUMNS
from binatlas.sources.files import FolderFiles, PackedFiles
from binatlas.sources.folder import Folder
from binatlas.sources.manifest import COVERAGE, read_manifest
from binatlas.sources.records import read_records
from tests.helpers import assert_rows, rows_of, settings, table, write_delivery


def test_manifest_preserves_strings_and_line_numbers_across_splits(spark, tmp_path):
    lines = [
        ("NA", "BINNING", "a, b"),
        *[(f"{n:03}", "COVERAGE", "x" * 50) for n in range(300)],
    ]
    manifest_path, _ = write_delivery(tmp_path, lines, {})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        manifest = read_manifest(spark, manifest_path)
    assert len(manifest.inputFiles()) > 5
    numbered_df = manifest.select("line_no", "sample_id", "stage", "folder")
    assert_rows(
        numbered_df, [(line_no, *line) for line_no, line in enumerate(lines, 1)]
    )


def test_manifest_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "manifest.csv").write_text("sample_id,stage\nS,BINNING\n")
    with pytest.raises(ValueError, match="folder"):
        read_manifest(spark, tmp_path / "manifest.csv")


def test_binning_is_joined_within_each_manifest_line(spark, tmp_path, caplog):
    lines = [(sample, "BINNING", "bins") for sample in "ABC"] + [
        ("A", "binning", "bins")
    ]
    files = {
        "bins/A_DASTool_contig2bin.tsv": "c1\tb1\nc2\tb1\nc3\n",
        "bins/A_DASTool_summary.tsv": "size\tbin\n100\tb1\n7\tlonely\n8\tNA\n",
        "bins/B_DASTool_contig2bin.tsv": "c4\tb1\n",
        "bins/C_DASTool_contig2bin.tsv": "c5\tb1\n",
        "bins/C_DASTool_summary.tsv": "name\tignored\nb1\t1\n",
    }
    binning = load_binning(spark, *write_delivery(tmp_path, lines, files))
    assert_rows(
        binning.select("manifest_line", "contig", "bin", "size"),
        [
            (1, "c1", "b1", "100"),
            (1, "c2", "b1", "100"),
            (1, "c3", None, "8"),
            (1, None, "lonely", "7"),
            (2, "c4", "b1", None),
            (3, "c5", "b1", None),
        ],
    )
    assert "ignored" not in binning.columns
    assert "bins/B_DASTool_summary.tsv (manifest line 2): file not found" in caplog.text


def test_stage_without_manifest_lines_is_empty_but_keeps_schema(spark, tmp_path):
    binning = load_binning(
        spark, *write_delivery(tmp_path, [("A", "COVERAGE", "x")], {})
    )
    assert binning.select("contig", "bin", "bin_score").count() == 0


def test_coverage_columns_are_matched_by_exact_name_in_any_folder(spark, tmp_path):
    folders = {"_A": "run [1]", "B": "a+b, 5%/"}
    folders |= {"C": f"{tmp_path}/abs", "D": f"file://{tmp_path}/uri"}
    files = {
        "run [1]/_A_coverage.tsv": "\ufeff#rname\tnumreads\r\n\r\n c1\t10\r\n",
        "a+b, 5%/B_coverage.tsv": "numreads\t##rname\trname\tx.y\nN/A\tc2\tsecond\t1",
        "abs/C_coverage.tsv": "rname\tNumReads\tmanifest_line\nc3\t3\t99\n",
        "uri/D_coverage.tsv": "rname\nc4\n",
    }
    lines = [(sample, "COVERAGE", folder) for sample, folder in folders.items()]
    coverage_df = load_coverage(spark, *write_delivery(tmp_path, lines, files))
    assert "sample_id" not in coverage_df.columns
    assert_rows(
        coverage_df.select(
            "_sample_id", "rname", "numreads", "`x.y`", "NumReads_2", "manifest_line_2"
        ),
        [
            ("_A", " c1", "10", None, None, None),
            ("B", "c2", None, "1", None, None),
            ("C", "c3", None, None, "3", "99"),
            ("D", "c4", None, None, None, None),
        ],
    )


def test_shared_taxonomy_folder_loads_once_per_manifest_line(spark, tmp_path, capsys):
    files = {"t/gtdbtk.bac120.summary.tsv": 'user_genome\twarnings\nb1\t"a ""b""\tc"\n'}
    delivery = write_delivery(
        tmp_path, [("A", "GTDBTK", "t"), ("", "GTDBTK", "t")], files
    )
    taxonomy = load_taxonomy(spark, *delivery)
    assert_rows(taxonomy.select("user_genome", "warnings"), [("b1", 'a "b"\tc')] * 2)
    assert capsys.readouterr().out == ""
    load_taxonomy(spark, *delivery, print_paths=True)
    assert capsys.readouterr().out == "t/gtdbtk.bac120.summary.tsv\n" * 2


@pytest.mark.parametrize("block_bytes", [7, 64])
def test_large_files_are_split_without_changing_the_result(
    spark, tmp_path, block_bytes
):
    plain = "".join(f"é{number}\t{number}\r\n" for number in range(40))
    multiline = "".join(f'c{number}\t"one\n""two""\n\tthree"\n' for number in range(20))
    header = "\ufeff" + " \n" * 40 + "#rname\tnumreads\n"
    bodies = {
        "A": plain,
        "B": multiline,
        "C": plain + '"open\n' + plain,
        "D": plain + "1\t2\t3",
    }
    files = {
        f"f/{sample}_coverage.tsv": header + body for sample, body in bodies.items()
    }
    manifest_path, root = write_delivery(
        tmp_path, [(s, "COVERAGE", "f") for s in bodies], files
    )
    manifest = read_manifest(spark, manifest_path)

    split_delivery = Delivery(
        manifest, FolderFiles(Folder.at(spark, root), block_bytes)
    )
    packed_df = table(spark, files.items(), "file_path string, file_text string")
    unsplit_delivery = Delivery(manifest, PackedFiles(packed_df))
    assert_rows(split_delivery.audit, rows_of(unsplit_delivery.audit))
    split_rows, unsplit_rows = (
        rows_of(
            delivery.scan(COVERAGE)
            .orderBy("manifest_line", "_position")
            .drop("_position")
        )
        for delivery in (split_delivery, unsplit_delivery)
    )
    assert split_rows == unsplit_rows and len(split_rows) == 60


def test_manifest_preserves_newlines_in_quoted_values(spark, tmp_path):
    manifest_path, _ = write_delivery(
        tmp_path, [("A", "X", 'two\n"lines"'), ("B", "X", "f")], {}
    )
    assert_rows(
        read_manifest(spark, manifest_path).select("folder"),
        [('two\n"lines"',), ("f",)],
    )


@pytest.mark.parametrize(
    "load, per_line", [(load_binning, 2), (load_coverage, 1), (load_taxonomy, 1)]
)
def test_every_skipped_file_is_logged(spark, tmp_path, caplog, load, per_line):
    stages = ("BINNING", "COVERAGE", "GTDBTK")
    lines = [
        ("S", stage, f"absent{number}") for number in range(150) for stage in stages
    ]
    load(spark, *write_delivery(tmp_path, lines, {}))
    assert len({record.message for record in caplog.records}) == 150 * per_line


def test_headerless_files_load_without_data_loss(spark, tmp_path):
    def make_line(file_index, prefix):
        return "\t".join(f"{prefix}{file_index}.{field}" for field in range(9)) + "\n"

    files = {
        f"f/{n}_coverage.tsv": make_line(n, "a") + make_line(n, "b") for n in range(260)
    }
    files["f/good_coverage.tsv"] = "#rname\tsample_id\nc1\tS\n"
    lines = [(sample, "COVERAGE", "f") for sample in [*range(260), "good"]]
    actual = {}
    coverage_df = load_coverage(spark, *write_delivery(tmp_path, lines, files))
    for row in coverage_df.drop(*PROVENANCE_COLUMNS).collect():
        values = row.asDict()
        actual |= values.pop(OTHER_COLUMNS) | {
            name: text for name, text in values.items() if text
        }
    expected = {
        f"a{n}.{field}": f"b{n}.{field}" for n in range(260) for field in range(9)
    }
    assert actual == expected | {"rname": "c1", "sample_id": "S"}


def test_small_file_is_opened_once_for_audit_and_scan(spark, tmp_path):
    class LoggingFolder(Folder):
        def open(self, path):
            with open(tmp_path / "opened", "a") as log:
                log.write(f"{path}\n")
            return super().open(path)

    files = {f"f/{sample}_coverage.tsv": "rname\nc\n" for sample in "AB"}
    manifest_path, root = write_delivery(
        tmp_path, [(s, "COVERAGE", "f") for s in "AB"], files
    )
    delivery = Delivery(
        read_manifest(spark, manifest_path), FolderFiles(LoggingFolder.at(spark, root))
    )
    assert delivery.audit.count() == delivery.scan(COVERAGE).count() == 2
    assert sorted((tmp_path / "opened").read_text().split()) == list(files)


def test_paths_are_normalized_lexically(spark):
    paths = [
        "/".join([*segments, "f"])
        for segments in product(["a", "", ".", ".."], repeat=4)
    ]
    expected = [(path, posixpath.normpath(path).replace("//", "/")) for path in paths]
    expected += [
        ("s3://b//x/../f", "s3://b/f"),
        ("file:///x/./f", "file:///x/f"),
        (None, None),
    ]
    df = table(spark, [pair[:1] for pair in expected], "path string")
    assert_rows(
        df.select("path", normalize_path(col("path")).alias("resolved")), expected
    )


def test_folder_and_packed_stores_agree_on_unnormalized_paths(spark, tmp_path):
    files = {"x/y/A_coverage.tsv": "rname\n"}
    lines = [
        ("A", "COVERAGE", folder)
        for folder in ("x//y", "./x/y", "absent/../x/y", "../x/y")
    ]
    manifest_path, root = write_delivery(tmp_path, lines, files)
    packed_store = PackedFiles(
        table(spark, files.items(), "file_path string, file_text string")
    )
    for store in (packed_store, FolderFiles(Folder.at(spark, root))):
        delivery = Delivery(read_manifest(spark, manifest_path), store)
        assert_rows(
            delivery.audit.select("file_path", "status"),
            [("x/y/A_coverage.tsv", "ok")] * 3 + [("../x/y/A_coverage.tsv", "missing")],
        )


def test_block_reads_match_whole_file_reads_with_random_quoting(spark, tmp_path):
    rng, expected = random.Random(0), []
    for file_index in range(150):
        data = "".join(
            rng.choices(['"', '""', "\t", "\n", "\r\n", "a", "é "], k=40)
        ).encode()
        (tmp_path / str(file_index)).write_bytes(data)
        try:
            records = list(read_records(io.BytesIO(data)))
            expected.append(
                (str(file_index), len(records), max(map(len, records)), records[0])
            )
        except ValueError:
            continue
    paths_df = spark.range(150).selectExpr("string(id) AS file_path")
    blocks_df = FolderFiles(Folder.at(spark, tmp_path), block_bytes=9).read(paths_df)
    valid_df = blocks_df.where("start = 0 AND NOT open_quote")
    assert 30 < len(expected) < 140
    assert_rows(
        valid_df.select("file_path", "record_count", "widest", "first_record"), expected
    )
