"""Export and read the wide sample-by-taxon matrix used by statistics and plotting tools."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from binatlas import storage
from binatlas.functions import tsv
from binatlas.functions.lineage import RANK_PREFIXES
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import Scope, materialize
from binatlas.sources import sinks
from binatlas.sources.files import FolderFiles
from binatlas.sources.folder import Folder

# Formats a sample's relative abundances in column order, filling in zeros for absent taxa.
_FORMAT_SHARES_SQL = r"""concat(
    array_join(transform(shares, (cell, i) -> concat(
        repeat('\t0.0', cell.place - if(i = 0, 0, shares[i - 1].place + 1)),
        '\t', cell.share)), ''),
    repeat('\t0.0', taxa - array_max(shares.place) - 1))"""


def export_abundance_matrix(
    profile: DataFrame, rank: str, output_folder: str
) -> DataFrame:
    """Write a `build_rank_profile` result as TSV with one column per taxon.

    Column names include the rank prefix (`p__Bacillota`; `p__` for unnamed taxa) and absent taxa
    are 0. Concatenating the part files in name order gives one table with a single header. Rows
    are built as strings, so there is no limit on the number of taxa.

    Returns the written matrix in long format, as `(sample_id, column_name, share)`.
    """
    spark = profile.sparkSession
    path = storage.join_path(output_folder, f"{rank.lower()}_abundance.tsv")
    with Scope(spark):
        column_name = concat(lit(RANK_PREFIXES[rank]), "taxon").alias("name")
        cells = materialize(profile.select("sample_id", column_name, "share"))
        header = materialize(cells.agg(sort_array(collect_set("name")).alias("names")))
        column_positions = header.selectExpr(
            "size(names) AS taxa", "posexplode(names) AS (place, name)"
        )
        lines = (
            join_lookup(cells, column_positions, ["name"])
            .groupBy("sample_id", "taxa")
            .agg(sort_array(collect_list(struct("place", "share"))).alias("shares"))
            .select(
                "sample_id",
                concat(tsv.as_field(col("sample_id")), expr(_FORMAT_SHARES_SQL)),
            )
            .toDF("sample_id", "line")
        )
        header_line = concat_ws(
            "\t", lit("sample_id"), transform("names", tsv.as_field)
        )
        with_header = lines.union(header.select(lit(None), header_line))
        sinks.write_lines(
            with_header.orderBy(asc_nulls_first("sample_id")).select("line"), path
        )
    return read_abundance_matrix(spark, path)


def read_abundance_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read `export_abundance_matrix` output in long format: `(sample_id, column_name, share)`."""
    part_files = [
        name for name in storage.list_names(spark, path) if name.startswith("part-")
    ]
    file_paths = spark.createDataFrame(pa.table({"file_path": part_files}))
    blocks = (
        FolderFiles(Folder.at(spark, path)).read(file_paths).filter("record_count > 0")
    )
    header = (
        blocks.select("file_path", "first_block", "first_record")
        .orderBy("file_path")
        .first()
    )
    column_positions = spark.createDataFrame(
        pa.table(
            {
                "place": range(len(header.first_record)),
                "column_name": header.first_record,
            }
        )
    )
    is_header_block = (col("file_path") == header.file_path) & (
        col("start") == header.first_block
    )
    cells = (
        blocks.select(
            "file_path", "start", posexplode("records").alias("index", "record")
        )
        .filter(~is_header_block | (col("index") > 0))
        .select(tsv.fields(col("record")).alias("fields"))
        .selectExpr("fields[0] AS sample_id", "fields")
        .selectExpr("sample_id", "posexplode(fields) AS (place, share)")
        .filter("place > 0")
    )
    named_cells = join_lookup(cells, column_positions, ["place"])
    return named_cells.select("sample_id", "column_name", col("share").cast("double"))
