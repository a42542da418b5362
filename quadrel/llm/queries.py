"""Queries that apply the corpus operators to the tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label). Queries return digests in place of large output
columns so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from quadrel.llm import bpe
from quadrel.llm.decontamination import find_contamination
from quadrel.llm.embedding_dedup import find_embedding_duplicates
from quadrel.llm.importance import (
    find_best_sample_size,
    select_top_k,
    fit_importance_model,
)
from quadrel.llm.jaccard_join import JaccardJoin
from quadrel.llm.language_id import fit_language_model
from quadrel.llm.line_dedup import drop_repeated_lines
from quadrel.llm.pieces import read_tokenizer
from quadrel.llm.secret_scan import PATTERNS, calibrate_scanner
from quadrel.llm.surrogates import replace_personal_data
from quadrel.llm.token_records import TokenRecords
from quadrel.operators.joins import SizedJoinSide
from quadrel.sources.tables import table_path
from quadrel.workspace import new_scratch_path

SURROGATE_KEY_SETTING = "spark.quadrel.surrogates.secret"
# For demo use only: this key is public, so anyone can recompute the surrogates.
TRIAL_KEY = "trial"
# One in this many high-quality documents is held out of the target set to calibrate the sample size.
CALIBRATION_FOLDS = 4


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def token_records(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to record files, then read them back and summarise each record."""
    records = TokenRecords(spark, folder or new_scratch_path(spark, "token-records"))
    records.write(
        read_corpus_table(spark, data_dir),
        read_tokenizer("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    return records.read(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (5-word shingles, Jaccard threshold 0.8)."""
    return (
        JaccardJoin()
        .classes(read_corpus_table(spark, data_dir))
        .select("doc_id", "class_id", "n_links")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document and return per-document line counts and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(docs.filter(~is_held_out))
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the secret key from the session config."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)
    pseudonymised = replace_personal_data(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), key
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        _size_as_long("entities").alias("n_entities"),
        _format_spans("entities").alias("spans"),
    )


def quality_resample(
    spark: SparkSession, data_dir: str, share: float | None = None
) -> DataFrame:
    """Return each document's importance weight for a high-quality, non-toxic target, and whether it is sampled.

    A document is high quality if at least one label says so and none marks it low quality or toxic. Documents
    containing terms indicative of the toxic set are never sampled. ``share`` is the fraction of all documents to
    sample. By default, the cutoff is chosen to best separate held-out high-quality documents from low-quality ones.
    If either class is missing, it falls back to the high-quality fraction of labelled documents, or 1 without labels.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    grouped_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_labels = grouped_labels.agg(
        F.min("quality").alias("quality"),
        expr("coalesce(max(toxic), 0) != 0 AS is_toxic"),
    )
    is_high_quality = expr("quality = 1 AND NOT is_toxic")
    is_held_out = lit(share is None) & (xxhash64("doc_id") % CALIBRATION_FOLDS == 0)
    target_docs = SizedJoinSide(
        doc_labels.filter(is_high_quality & ~is_held_out).select("doc_id")
    ).matching(docs)
    toxic_docs = SizedJoinSide(doc_labels.filter("is_toxic").select("doc_id")).matching(
        docs
    )
    ranked = fit_importance_model(target_docs, docs, unwanted=toxic_docs).rank(
        docs, common_length=1_024
    )
    if share is None:
        gain = when(is_high_quality & is_held_out, CALIBRATION_FOLDS).when(
            col("quality") == 0, -1
        )
        if (
            sample_size := find_best_sample_size(
                ranked, doc_labels.select("doc_id", gain.alias("gain"))
            )
        ) is not None:
            return select_top_k(ranked, sample_size)
        share = doc_labels.agg(
            coalesce(avg(is_high_quality.cast("int")), lit(1))
        ).first()[0]
    return select_top_k(ranked, round(share * ranked.count()))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (same label, cosine threshold 0.93), connected component and keep flag."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenise_with_digests(
        read_corpus_table(spark, data_dir), tokenizer_dir
    ).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts and a digest of the regex matches, plus all detected spans."""
    docs = read_corpus_table(spark, data_dir)
    pattern_spans = F.filter("secrets", lambda span: span["kind"].isin(*PATTERNS))
    counts = [
        _size_as_long(expr(f"filter(secrets, span -> span.kind = '{kind}')")).alias(
            f"n_{kind}"
        )
        for kind in PATTERNS
    ]
    digest = sha2(_format_spans(pattern_spans), 256).alias("base_sha256")
    return (
        calibrate_scanner(docs)
        .scan(docs)
        .select("doc_id", *counts, digest, _format_spans("secrets").alias("spans"))
    )


def tokenise_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents to packed ``ids`` with the end-of-word BPE vocabulary, and hash the ids and decoded text."""
    tokenised = bpe.round_trip(
        docs, read_tokenizer("word_bpe_49k.json", tokenizer_dir), packed=True
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenised.select("doc_id", "n_tokens", *digests, "ids")


def _size_as_long(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
