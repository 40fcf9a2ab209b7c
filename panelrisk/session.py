"""SparkSession setup with the configuration the jobs are tuned for."""

import io
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from panelrisk import storage

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Repeated fits and micro-batches reuse the generated code of the same few hundred stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, and the verbose form is unused.
    "spark.sql.ui.explainMode": "simple",
}

_PACKAGE = Path(__file__).resolve().parent
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("panelrisk").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    zip_path = (
        f"{storage.create_temp_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    storage.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_app_ids.add(app_id)
