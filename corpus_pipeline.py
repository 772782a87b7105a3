"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mask and encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels`
and `benchmark` tables. All stages except the last preserve their input columns, including extra
ones, and all of them accept empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from binatlas import storage
from binatlas.llm.decontamination import drop_contaminated
from binatlas.llm.jaccard import drop_near_duplicates
from binatlas.llm.pieces import encode_pieces
from binatlas.llm.pii import redact_pii
from binatlas.llm.quality import drop_low_quality, get_trusted_ids
from binatlas.llm.queries import PIECE_MODEL_FILE_NAME
from binatlas.llm.segments import get_tokenizer_path
from binatlas.llm.tables import read_table
from binatlas.scratch import Scope, materialize, new_scratch_path
from binatlas.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language.

    Also drops rows with a null id, null text or no words, and deduplicates by id.
    """
    return drop_low_quality(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Keeps documents with null text or no words. Drops null ids and deduplicates by id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Keeps documents with null or empty text. Drops null ids and deduplicates by id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Preserves all rows and null texts."""
    return redact_pii(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, ids, n_tokens)` for every row. Null or empty text yields only the EOS id."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL_FILE_NAME))
    return encoded.selectExpr("doc_id", "ids", "CAST(size(ids) AS long) AS n_tokens")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Only the final result is retained. It is written to `output`, which must not already exist and
    defaults to a new path in the shared scratch directory.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    output = output or new_scratch_path(spark, "corpus")
    with Scope(spark):
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(storage.escape_glob(output))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens"
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    print(
        f"Encoded {run(build_session(), arguments.tables, arguments.output).count()} documents"
    )
