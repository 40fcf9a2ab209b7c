"""Synthetic text and edge-case rows for testing the corpus operators."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelrisk.frames import create_local_df

SYLLABLES = {
    "en": "th er an in on re ed ha st ing".split(),
    "de": "sch ung ei ge ber lich tz au ü keit".split(),
    "es": "ción os ado ll ñ ra ue mente ja í".split(),
    "fr": "eau oi é ment ier que ç ai eux è".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "words",
        "label",
        "score",
        "count",
        "size",
        "first",
        "at",
        "shingle",
        "salt",
        "root",
        "draw",
    ),
    *(
        "fingerprint",
        "identity",
        "row",
        "repeat",
        "tokens",
        "posterior",
        "rate",
        "quality",
    ),
    *(
        "toxicity",
        "pii_spans",
        "value",
        "values",
        "key",
        "host",
        "verdict",
        "row_index",
        "rank",
    ),
)


def words(rng: Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, label int")
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
