"""Running numpy code on batches of texts inside Spark tasks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from panelrisk.functions.columns import ColumnOrName
from panelrisk.session import ship_package


def make_text_udf(
    spark: SparkSession, work: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[ColumnOrName], Column]:
    """A column function that applies ``work`` to Arrow batches of texts.

    Only the text enters Python. ``work`` is broadcast, with the model whose method it may be, so
    that model must have a fixed size.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(work)

    def apply(texts: pa.Array) -> pa.Array:
        return shared.value(texts)

    apply.__name__ = getattr(work, "func", work).__name__
    return arrow_udf(apply, result_type)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts of a batch, one at a time. A null text is empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_decoded_texts(texts: pa.Array) -> Iterator[str]:
    return (text.decode(errors="replace") for text in iter_utf8_texts(texts))
