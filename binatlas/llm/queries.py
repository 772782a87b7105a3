"""Queries that run each corpus operator on a full table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from binatlas.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from binatlas.llm.html_text import extract_main_text
from binatlas.llm.jaccard import jaccard_join
from binatlas.llm.licenses import scan_licenses
from binatlas.llm.neighbours import build_index, search_index
from binatlas.llm.pieces import round_trip_pieces
from binatlas.llm.pii import PII_KINDS, find_pii
from binatlas.llm.quality import classify_quality, get_trusted_ids
from binatlas.llm.segments import get_tokenizer_path
from binatlas.llm.tables import read_table
from binatlas.llm.token_store import write_token_store
from binatlas.llm.warc import write_archive
from binatlas.scratch import materialize, new_scratch_path

PIECE_MODEL_FILE_NAME = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Rows whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_SAMPLE_INTERVAL = 100


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mentions (base columns) and its labels including notices."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    mentions = F.filter("matches", lambda match: ~match["is_notice"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at Jaccard >= 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def token_store_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all token ids under `output`, then fetch each document by key and checksum it."""
    documents = read_table(spark, data_dir, "documents")
    path = output or new_scratch_path(spark, "tokens")
    store = write_token_store(
        documents, path, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return store.fetch(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding in the full table."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = materialize(build_index(embeddings))
    return search_index(
        index, embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the unobfuscated ones."""
    unobfuscated = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(unobfuscated, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a model trained on trusted text."""
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_quality(read_table(spark, data_dir, "documents"), trusted_ids)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its piece ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return round_trip_pieces(
        documents, get_tokenizer_path(PIECE_MODEL_FILE_NAME)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages under `output`, then fetch each through the index and hash its payload."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, output or new_scratch_path(spark, "archive"))
    return archive.read(archive.find(pages)).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, and the best-matching item."""
    documents = read_table(spark, data_dir, "documents")
    overlaps = find_benchmark_overlaps(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return flag_contaminated(documents, overlaps)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
