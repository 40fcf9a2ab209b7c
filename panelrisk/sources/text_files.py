"""Write study results as plain text.

With ``by``, each line is prefixed with its group's key values and a tab. A group's lines are
contiguous and sorted within one file; different groups are written in parallel.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from panelrisk.frames import run_concurrently
from panelrisk.operators.study import Study

LINES_PER_BLOCK = 4_096


class StudyFolders(NamedTuple):
    """Output folders for a study's feature ranking, ROC curve and report."""

    ranking: str
    roc: str
    report: str

    @classmethod
    def under(cls, folder: str) -> "StudyFolders":
        return cls(*(f"{folder}/{name}" for name in cls._fields))


def sink_study(study: Study, folders: StudyFolders) -> None:
    """Write a study's feature ranking, ROC curve and report."""
    write_tasks = (
        lambda: write_feature_ranking(study.ranking, folders.ranking),
        lambda: write_roc(study.roc(), folders.roc),
        lambda: write_report(study.report(), folders.report),
    )
    run_concurrently(study.test.sparkSession, write_tasks)


def write_feature_ranking(
    ranking: DataFrame, path: str, by: Sequence[str] = ()
) -> None:
    """Write ``(name,importance)`` lines, most important first."""
    _write_sorted_text(
        _select_lines(
            ranking,
            _format_delimited("()", "feature", "importance"),
            "importance_rank",
            by,
        ),
        by,
        path,
    )


def write_roc(roc: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write ``(fpr,tpr)`` lines in curve order.

    The curve grows with the data, so its lines are sorted and concatenated into blocks in
    parallel. The task that writes the file only has to copy the finished blocks.
    """
    ordered_lines = sort_array(collect_list(struct("position", "text")))["text"]
    blocks = (
        _select_lines(roc, _format_delimited("()", "fpr", "tpr"), "point_no", by)
        .groupBy(*by, floor(col("position") / LINES_PER_BLOCK))
        .agg(
            F.min("position").alias("position"),
            array_join(ordered_lines, "\n").alias("text"),
        )
    )
    _write_sorted_text(blocks, by, path)


def write_report(report: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write ``metric = value`` and ``metric(label) = value`` lines in entry order."""
    label = when(isnotnull("label"), _format_delimited("()", "label"))
    value = coalesce("detail", _format_value("metric_value"))
    line = concat_ws("", "metric", label, lit(" = "), value)
    _write_sorted_text(_select_lines(report, line, "entry_no", by), by, path)


def write_class_profile(profile: DataFrame, path: str) -> None:
    """Write one ``[class,avg,avg,avg]`` line per class."""
    avg_columns = (name for name in profile.columns if name.startswith("avg_"))
    line = _format_delimited("[]", "mortality_class", *avg_columns)
    _write_sorted_text(_select_lines(profile, line, "mortality_class", by=()), (), path)


def _select_lines(
    df: DataFrame, line: Column, sort_column: str, by: Sequence[str]
) -> DataFrame:
    text = concat_ws("\t", *map(_format_value, by), line)
    return df.select(*by, col(sort_column).alias("position"), text.alias("text"))


def _write_sorted_text(df: DataFrame, by: Sequence[str], path: str) -> None:
    partitioned_df = df.repartition(*by) if by else df.repartition(1)
    sorted_df = partitioned_df.sortWithinPartitions(*by, "position").select("text")
    sorted_df.write.option("maxRecordsPerFile", 0).text(path)


def _format_delimited(brackets: str, *columns: str) -> Column:
    opening, closing = map(lit, brackets)
    return concat(opening, concat_ws(",", *map(_format_value, columns)), closing)


def _format_value(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("null"))
