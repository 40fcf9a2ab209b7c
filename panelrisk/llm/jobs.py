"""Jobs that run the operators with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url). Jobs that need a block list, triaged findings or token files also take the path to them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from panelrisk.llm import toxicity
from panelrisk.llm.decontamination import find_benchmark_matches
from panelrisk.llm.mixing import compute_mixing_rates
from panelrisk.llm.near_duplicates import find_near_duplicate_groups
from panelrisk.llm.pii import BASE_DETECTORS, detect_pii
from panelrisk.llm.pii_examples import create_synthetic_examples
from panelrisk.llm.quality import fit_quality_model, score_quality
from panelrisk.llm.secret_scan import fit_secret_model, scan_secrets
from panelrisk.llm.span_tagger import SpanTagger
from panelrisk.llm.token_counts import count_tokens, list_token_files
from panelrisk.llm.topk import exact_top_k, quantize
from panelrisk.llm.training import is_held_out
from panelrisk.llm.url_filter import classify_urls
from panelrisk.sources.tables import table_path

VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10
QUALITY_THRESHOLD = 0.3

# Target share of tokens for each language in the training mix.
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label`` for labelled documents, excluding the held-out set."""
    labels = read(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def get_language_labels(docs: DataFrame) -> DataFrame:
    """Return texts and their declared language as training data for the domain classifier."""
    return docs.select("text", col("lang").alias("domain"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, find the top ten other vectors by integer inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return exact_top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, a base span hash and all spans as text."""
    tagger = SpanTagger.fit(create_synthetic_examples(spark))
    detections = detect_pii(
        read(spark, data_dir, "documents").select("doc_id", "text"), tagger
    )
    base_spans = F.filter("pii_spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_DETECTORS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match ``TARGET_WEIGHTS``."""
    docs = read(spark, data_dir, "documents")
    classes = enumerate([*TARGET_WEIGHTS, "other"])
    share_cols = (
        col("posterior")[index].alias(f"{name}_share") for index, name in classes
    )
    rates = compute_mixing_rates(docs, get_language_labels(docs), TARGET_WEIGHTS)
    return rates.select("doc_id", "tokens", "rate", "copies", *share_cols)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item and its position."""
    return find_benchmark_matches(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), "quality", QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, load_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), "toxicity", toxicity.SCORE_THRESHOLD
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str, block_list: str) -> DataFrame:
    """Classify each URL against a text file of blocked domains and pages (# starts a comment)."""
    entry = regexp_extract("value", r"^\s*([^\s#]*)", 1)
    blocked_keys = spark.read.text(block_list).select(entry.alias("key"))
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), blocked_keys
    )


def secret_report(spark: SparkSession, data_dir: str, findings: str) -> DataFrame:
    """Classify each candidate credential with a forest model fitted on triaged findings."""
    docs = read(spark, data_dir, "documents").selectExpr(
        "doc_id", "source AS path", "text"
    )
    return scan_secrets(docs, fit_secret_model(spark.read.parquet(findings)))


def document_lengths(
    spark: SparkSession, data_dir: str, separator: int, token_bytes: int = 2
) -> DataFrame:
    """Count tokens per document in a directory of flat, little-endian .bin token files."""
    return count_tokens(
        list_token_files(spark, data_dir), separator, f"<u{token_bytes}"
    )


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
