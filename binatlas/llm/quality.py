"""Filter low-quality documents by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from binatlas.llm.blocks import release_shuffles, short_lived_shuffles
from binatlas.llm.kneser_ney import KneserNeyModel
from binatlas.llm.tables import IdSet, deduplicate_by_id
from binatlas.primitives.columns import select_columns
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import Scope, materialize, new_scratch_path

# Hold out one in this many trusted texts to calibrate cutoffs on unseen high-quality text.
HOLDOUT_MODULUS = 5
# Weight of the pooled quantile in each language's cutoff, as a pseudo-count of held-out texts.
POOLED_PRIOR_WEIGHT = 20
# Quantiles are computed from an exact histogram of log-perplexity with this bin width.
_BIN_WIDTH = 1 / 256


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    return labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 4.0,
) -> DataFrame:
    """Score all documents with a Kneser-Ney model trained on the documents in `trusted_ids`.

    Perplexity varies by language, so each `lang` has its own cutoff: `tolerance` times the
    `quantile` of its held-out trusted perplexities. That quantile is shrunk towards the pooled
    quantile of all languages, more strongly for small samples. Only distinct trusted texts are
    used, so low-quality documents and exact duplicates do not affect the cutoffs. If the entire
    holdout set is empty, the cutoff is infinite.

    Returns one row per document: `doc_id`, `lang`, `n_words`, `perplexity`, `percentile` (the
    fraction of its language in the same or a lower perplexity bin), `cutoff` and `keep`. Identical
    texts in a language get the same result. Null texts and texts without words have null perplexity
    and are not kept. A null `lang` is treated as its own language. Without trusted text, the model
    is uniform and its scores are largely uninformative.

    Rows with a null id are dropped, duplicate ids are resolved by keeping the greatest text, and
    other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    spark = documents.sparkSession
    with Scope(spark) as scope:
        corpus = deduplicate_by_id(
            select_columns(documents, "documents", ["doc_id", "text", "lang"])
        )
        trusted_docs = IdSet.of(trusted_ids.select("doc_id").distinct()).select_from(
            corpus
        )
        splits = materialize(_deduplicate_and_split_texts(trusted_docs))
        training_docs = IdSet.of(
            splits.filter("NOT held_out").select("doc_id")
        ).select_from(corpus)
        with short_lived_shuffles(spark):
            model = KneserNeyModel.train(
                training_docs, new_scratch_path(spark, "model")
            )
        release_shuffles(spark)

        scores = materialize(
            model.perplexities(corpus)
            .join(corpus.select("doc_id", "lang"), "doc_id")
            .join(splits.filter("held_out"), "doc_id", "left")
            .withColumn("bin", ceil(log("perplexity") / _BIN_WIDTH))
        )
        bin_stats = _compute_bin_percentiles(scores, quantile, tolerance)
        scores_with_cutoffs = join_lookup(scores, bin_stats, ["lang", "bin"], "left")
        passes_cutoff = coalesce(col("perplexity") <= col("cutoff"), lit(False))
        columns = ["doc_id", "lang", "n_words", "perplexity", "percentile", "cutoff"]
        return scope.keep(
            scores_with_cutoffs.select(*columns, passes_cutoff.alias("keep"))
        )


def drop_low_quality(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the documents that pass `classify_quality`, deduplicated by id, with all columns."""
    documents = deduplicate_by_id(documents)
    classified = classify_quality(documents, trusted_ids)
    return IdSet.of(classified.filter("NOT keep").select("doc_id")).remove_from(
        documents
    )


def _deduplicate_and_split_texts(trusted_docs: DataFrame) -> DataFrame:
    """Return `(doc_id, held_out)` per distinct training text and per held-out (text, lang) pair."""
    # Split on the text hash so that duplicates of a held-out document cannot leak into training.
    fingerprint = xxhash64("text")
    is_held_out = pmod(fingerprint, lit(HOLDOUT_MODULUS)) == 0
    return (
        trusted_docs.groupBy(
            fingerprint, is_held_out.alias("held_out"), when(is_held_out, col("lang"))
        )
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "held_out")
    )


def _compute_bin_percentiles(
    scores: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Compute `percentile` and `cutoff` for each language and bin.

    The window functions run over aggregated bins rather than individual documents.
    """
    holdout_bin = when(col("held_out"), col("bin"))
    scores = scores.filter("bin IS NOT NULL").withColumn("trusted", holdout_bin)
    quantile_bin = expr(
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY trusted)"
    )
    lang_weight = col("texts") / (col("texts") + POOLED_PRIOR_WEIGHT)
    smoothed_bin = lang_weight * coalesce("own", lit(0)) + (1 - lang_weight) * col(
        "pooled"
    )
    cutoff = coalesce(tolerance * exp(smoothed_bin * _BIN_WIDTH), lit(float("inf")))
    cutoffs = (
        scores.groupBy("lang")
        .agg(quantile_bin.alias("own"), count("trusted").alias("texts"))
        .crossJoin(scores.agg(quantile_bin.alias("pooled")))
        .select("lang", cutoff.alias("cutoff"))
    )
    lang_window = Window.partitionBy("lang")
    percentile = F.sum("count").over(lang_window.orderBy("bin")) / F.sum("count").over(
        lang_window
    )
    bin_counts = scores.groupBy("lang", "bin").count()
    return join_lookup(
        bin_counts.select("lang", "bin", percentile.alias("percentile")),
        cutoffs,
        ["lang"],
    )
