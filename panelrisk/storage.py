"""Helpers for temporary tables and atomic writes on the cluster's shared file system."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Folders published by this process. ``retire`` may delete only these.
_published: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder, which lasts as long as it does.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="panelrisk-")
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/panelrisk/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if given, or a new output path for ``job`` under the shared folder."""
    return out_dir.rstrip("/") if out_dir else new_folder_path(spark, job)


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    folder = new_folder_path(spark, "scratch")
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(
    df: DataFrame, partition_by: str | None = None, unindexed: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, so it is computed only once.

    The result survives executor loss, freezes non-deterministic columns, allows column pruning for
    each consumer and gives the planner accurate size statistics.
    """
    return store(
        df, f"{create_temp_folder(df.sparkSession)}/rows", partition_by, unindexed
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def store(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    unindexed: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the rows read back from it.

    ``unindexed`` columns skip min/max statistics, which are slow for long, identical strings.
    """
    options = {f"parquet.column.statistics.enabled#{name}": False for name in unindexed}
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_atomically(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Create ``folder`` atomically, or do nothing if it already exists.

    ``write`` populates a hidden staging folder, which is then renamed. A job built from such steps
    is safe to restart: completed steps are skipped and interrupted ones publish no partial output.
    """
    if exists(spark, folder):
        return
    staging_folder = posixpath.join(
        posixpath.dirname(folder.rstrip("/")), f"_staging-{uuid.uuid4().hex}"
    )
    try:
        write(staging_folder)
        rename(spark, staging_folder, folder)
    except Exception:
        fs, path = _get_fs_and_path(spark, staging_folder)
        fs.delete(path, True)
        raise
    _published.add(folder)


def retire(spark: SparkSession, folder: str) -> None:
    """Delete an obsolete folder, but only if this process published it."""
    if folder in _published:
        _published.remove(folder)
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def publish_next_version(
    spark: SparkSession, parent: str, prefix: str, write: Callable[[str], None]
) -> str:
    """Publish the next version folder (``<prefix>1``, ``<prefix>2``, ...) and return its path."""
    folder = f"{parent}/{prefix}{max(list_folder_numbers(spark, parent, prefix), default=0) + 1}"
    publish_atomically(spark, folder, write)
    return folder


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in the absolute path of ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).depth()


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def list_folder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """List the numbers of the subfolders named ``<prefix><number>``, in ascending order."""
    return sorted(map(int, list_folder_suffixes(spark, folder, prefix)))


def list_folder_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the subfolder names that start with ``prefix``, with the prefix removed."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small metadata file, which must not already exist."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small metadata file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for ``location``; PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
