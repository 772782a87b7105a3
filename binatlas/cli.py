"""Command-line interface: `binatlas <command> ...` or `python -m binatlas <command> ...`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from binatlas import plans, storage
from binatlas.jobs import read_audit
from binatlas.jobs.mag_table import TABLE_FILE_NAMES, run_mag_table_job
from binatlas.jobs.resumable_load import MANIFEST_LINES_PER_BATCH, ResumableLoader
from binatlas.operators.catalog import preview_catalog
from binatlas.operators.read_sets import DEFAULT_TARGET_FOLDER
from binatlas.session import build_session
from binatlas.sources.inventory import list_read_files
from binatlas.sources.reporting import DeliveryError
from binatlas.sources.sinks import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("binatlas").setLevel(logging.INFO)
    try:
        arguments.run(build_session(arguments.master), arguments)
    except (AnalysisException, DeliveryError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"ERROR {error}") from error


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `binatlas.plans`, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "binatlas.plans.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    mag_table = run_mag_table_job(
        spark,
        arguments.manifest,
        arguments.output,
        arguments.format,
        arguments.per_sample,
        arguments.single_file,
        root=arguments.root,
        on_error=arguments.on_error,
        print_paths=arguments.print_paths,
    )
    preview_catalog(mag_table).show()


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    num_batches = ResumableLoader(spark, arguments.output).run(
        arguments.manifest,
        arguments.root,
        arguments.batch_lines,
        on_error=arguments.on_error,
    )
    print(f"Loaded {num_batches} batch(es)")


def _audit_reads(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files = list_read_files(spark, arguments.reads)
    layouts = write_parquet(
        read_audit.audit_read_sets(
            spark, arguments.list, files, arguments.target, arguments.limit
        ),
        storage.join_path(arguments.output, read_audit.LAYOUT_FILE_NAME),
    )
    read_audit.save_retry_list(
        layouts.select("line_no", "accession"), files, arguments.output
    )
    report = read_audit.save_accession_report(layouts, arguments.output)
    report.filter("list_position <= 1").select("status", "status_count").show()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = get_available_queries()[arguments.name]
    output = arguments.output
    if "output" in inspect.signature(query).parameters:
        result = query(spark, arguments.tables, output=output)
    else:
        result = query(spark, arguments.tables)
        if output:
            result = write_parquet(
                result, storage.join_path(output, f"{arguments.name}.parquet")
            )
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="binatlas", description="Genome catalogs on Spark"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument(
        "manifest", help="CSV with study_id, sample_id, stage and folder"
    )
    delivery.add_argument("output", help="folder to write into")
    delivery.add_argument("--root", default=".", help="where relative folders start")
    delivery.add_argument("--on-error", choices=["skip", "fail"], default="skip")

    build = add_command(
        "build", _build, "build and save the genome table of a delivery", delivery
    )
    build.add_argument("--format", choices=TABLE_FILE_NAMES, default="tsv")
    build.add_argument(
        "--per-sample", action="store_true", help="take abundance within samples"
    )
    build.add_argument(
        "--single-file", action="store_true", help="write one text file, not parts"
    )
    build.add_argument(
        "--print-paths", action="store_true", help="print every expected file"
    )

    load = add_command(
        "load", _load, "load a delivery into stage tables, resumably", delivery
    )
    load.add_argument("--batch-lines", type=int, default=MANIFEST_LINES_PER_BATCH)

    audit = add_command(
        "audit-reads", _audit_reads, "check wanted runs against stored read files"
    )
    audit.add_argument("list", help="text file with one accession per line")
    audit.add_argument("reads", help="folder that holds the FASTQ files")
    audit.add_argument(
        "output", help="folder for the layouts, the report and the retry list"
    )
    audit.add_argument(
        "--target", default=DEFAULT_TARGET_FOLDER, help="where the files belong"
    )
    audit.add_argument(
        "--limit", type=int, default=0, help="audit only the first N runs"
    )

    query = add_command(
        "query", _query, "run a ready-made query on a folder of loaded tables"
    )
    query.add_argument(
        "name", choices=get_available_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("tables", help="folder of Parquet tables")
    query.add_argument(
        "--output", help="folder for what the query writes, or for <name>.parquet"
    )
    return parser
