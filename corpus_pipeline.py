"""Build a training mix from raw documents in five ``panelrisk.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. All stages but the
last preserve the input columns, including extra ones, regardless of their names or null values.
Every stage processes text without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelrisk import storage
from panelrisk.llm import jobs
from panelrisk.llm.decontamination import drop_contaminated
from panelrisk.llm.mixing import mix_domains
from panelrisk.llm.near_duplicates import drop_near_duplicates
from panelrisk.llm.pii import redact_pii
from panelrisk.llm.pii_examples import create_synthetic_examples
from panelrisk.llm.span_tagger import SpanTagger
from panelrisk.llm.toxicity import drop_toxic, fit_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null or empty texts and non-toxic duplicates are kept."""
    return drop_toxic(
        docs,
        fit_toxicity_model(docs, jobs.load_training_labels(spark, sf_dir, "toxic")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, the one with the lowest ID.

    Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null or empty texts and uncontaminated duplicates are kept.
    """
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    A null text stays null and gets a null ``n_chars``.
    """
    redacted_df = redact_pii(docs, SpanTagger.fit(create_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample documents so that each language has its target token share.

    Null and blank texts are dropped. If ``lang`` is null, the language is inferred from the text.
    Duplicate rows are counted separately. Columns added by ``mix_domains`` overwrite existing
    columns with the same names.
    """
    return mix_domains(docs, jobs.get_language_labels(docs), jobs.TARGET_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to ``<out_dir>/<stage>``.

    Results are written atomically, so a rerun with the same ``out_dir`` resumes after the last
    completed stage.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}"
        if not storage.exists(spark, stage_dir):
            storage.publish_atomically(
                spark, stage_dir, stage(spark, docs, sf_dir).write.parquet
            )
        docs = spark.read.parquet(stage_dir)
    return docs
