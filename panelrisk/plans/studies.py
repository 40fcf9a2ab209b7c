"""End-to-end jobs that produce feature rankings, ROC curves and reports from labelled data."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelrisk.defaults import CAUSES, COPD, NUM_FOLDS, LAST_YEAR
from panelrisk.frames import run_concurrently, create_local_df, union_by_name
from panelrisk.functions.labels import predicted_label
from panelrisk.operators.air import is_parseable, parse_air_records
from panelrisk.operators.causes import fit_forest_per_cause, partition_by_cause
from panelrisk.operators.classes import compute_class_balance, count_classes
from panelrisk.operators.features import drop_incomplete_rows
from panelrisk.operators.forest import LARGE_FOREST, predict, train_forest
from panelrisk.operators.mortality import filter_cause
from panelrisk.operators.panel import build_panel
from panelrisk.operators.report import curve_steps, build_evaluation_report
from panelrisk.operators.sampling import is_test_row, rebalance
from panelrisk.operators.study import (
    DEFAULT_STUDY_SETTINGS,
    Study,
    StudySettings,
    evaluate_fits,
    prepare_labelled_rows,
    run_study,
)
from panelrisk.operators.tuning import curve_sizes
from panelrisk.schemas import DOUBLE, FEATURES, INT, LONG, STRING, build_schema
from panelrisk.sources.handover import register_view, load_training_table
from panelrisk.sources.models import ForestWithEncoding, load_forest, save_forest
from panelrisk.sources.tables import (
    read_air_quality_table,
    read_mortality_table,
    read_table,
    table_path,
)
from panelrisk.sources.text_files import (
    StudyFolders,
    write_class_profile,
    write_feature_ranking,
    sink_study,
)
from panelrisk.storage import (
    exists,
    materialize,
    resolve_output_folder,
    publish_atomically,
    store,
)

CAUSE_RANKING_SCHEMA = build_schema(
    cause_name=STRING,
    feature=STRING,
    importance=DOUBLE,
    importance_rank=INT,
    row_count=LONG,
    rise_count=LONG,
    auc=DOUBLE,
)


def training_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the handover file's valid lines as the SQL view ``air`` and quarantine invalid lines."""
    lines_dir = f"{resolve_output_folder(spark, out_dir, 'training')}/lines"
    return register_view(
        load_training_table(spark, table_path(data_dir, "panel_lines"), lines_dir)
    )


def training_view_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the handover file by class using the ``air`` view, and write the result as text."""
    output_root = resolve_output_folder(spark, out_dir, "training-profile")
    training_table_load(spark, data_dir, output_root)
    profile = spark.sql("""
        SELECT CAST(mortality_class AS INT) AS mortality_class, count(*) AS row_count,
               avg(good_days) AS avg_good_days, avg(unhealthy_days) AS avg_unhealthy_days,
               avg(max_aqi) AS avg_max_aqi, stddev_samp(good_days) AS stddev_good_days
        FROM air GROUP BY 1
        """)
    write_class_profile(profile, f"{output_root}/class_profile")
    return profile


def analyse(
    spark: SparkSession,
    handover_path: str,
    ranking_dir: str,
    roc_dir: str,
    report_dir: str,
    lines_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> Study:
    """Run a study on a handover file and write its ranking, ROC curve and report.

    The three output folders must not exist. Valid and rejected lines are stored in ``lines_dir``.
    """
    folders = StudyFolders(ranking_dir, roc_dir, report_dir)
    if existing := [folder for folder in folders if exists(spark, folder)]:
        raise FileExistsError(
            f"Output folders must be new, but these exist: {existing}"
        )
    training_df = load_training_table(
        spark, handover_path, resolve_output_folder(spark, lines_dir, "lines")
    )
    study = run_study(training_df, "line_no", settings)
    sink_study(study, folders)
    return study


def study_cross_validated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the feature ranking and test metrics of a 10-fold cross-validated forest."""
    study = _analyse_table(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir, "study"),
        DEFAULT_STUDY_SETTINGS,
    )
    metric_cols = (
        "row_count",
        "label_one_class",
        "tp",
        "fp",
        "fn",
        "tn",
        "auc",
        "hard_auc",
    )
    return study.ranking_with_summary().select(*study.ranking.columns, *metric_cols)


def study_with_switches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebalanced: bool = False,
    categorical: bool = True,
    folds: int | None = NUM_FOLDS,
    cause: str = COPD,
) -> DataFrame:
    """Run the study, by default without rebalancing and with binary features as categorical."""
    training_df = drop_incomplete_rows(
        filter_cause(read_table(spark, data_dir, "training_rows"), [cause])
    )
    settings = StudySettings(
        folds=folds, rebalanced=rebalanced, categorical=categorical
    )
    study = run_study(materialize(training_df), settings=settings)
    sink_study(
        study,
        StudyFolders.under(resolve_output_folder(spark, out_dir, "switched-study")),
    )
    negative_count, positive_count, _ = count_classes(study.fitted).first()
    score_counts = study.sweep.selectExpr("score", "ones + zeros AS rows")
    (mean_score,) = score_counts.selectExpr("sum(score * rows) / sum(rows)").first()
    ranking = study.ranking_with_summary().filter(lit(study.census.label_one_rows > 0))
    return ranking.select(
        "feature",
        col("feature").isin(study.forest.categorical).alias("categorical"),
        *("importance", "importance_rank", "row_count", "label_one_class"),
        lit(negative_count).cast("long").alias("train_zeros"),
        lit(positive_count).cast("long").alias("train_ones"),
        *("tp", "fp", "fn", "tn", "auc"),
        lit(mean_score).cast("double").alias("mean_score"),
    )


def study_full_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] | None = None,
    steps: int | None = 5,
) -> DataFrame:
    """Return the direct fit's 15-entry evaluation report, including both learning curve series.

    If ``sizes`` is omitted, use ``steps`` of the training set sizes 10, 110, 210, ..., or all of
    them if ``steps`` is ``None``.
    """
    select_sizes = (
        partial(curve_sizes, steps=steps) if sizes is None else lambda _: sizes
    )
    settings = StudySettings([LARGE_FOREST], folds=None, curve_sizes=select_sizes)
    study = _analyse_table(
        spark, data_dir, resolve_output_folder(spark, out_dir, "full-report"), settings
    )

    entries = build_evaluation_report(
        study.summary, None, str(study.forest.params), study.curve
    )
    scalar_entries = entries.filter("entry_no NOT IN (13, 14)").withColumn(
        "step_no", lit(0)
    )
    report = union_by_name(
        [scalar_entries, curve_steps(spark, study.curve, first_entry=13)],
        fill_missing=True,
    )
    return report.filter(lit(study.census.label_one_rows > 0)).select(
        *(
            "entry_no",
            "step_no",
            "metric",
            "label",
            "train_size",
            "metric_value",
            "detail",
        ),
        lit(study.census.row_count).cast("long").alias("row_count"),
        lit(study.fitted.count()).cast("long").alias("balanced_rows"),
    )


def study_direct_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one large forest without cross-validation and return all rows, with test rows scored."""
    settings = StudySettings([LARGE_FOREST], folds=None)
    study = _analyse_table(
        spark, data_dir, resolve_output_folder(spark, out_dir, "direct-fit"), settings
    )
    is_test = is_test_row("line_no")
    combined_df = study.labelled.filter(~is_test).unionByName(
        study.scored, allowMissingColumns=True
    )
    return combined_df.select(
        "line_no",
        col("mortality_class").cast("int"),
        "label",
        is_test.alias("held_out"),
        "score",
        "prediction",
    )


def study_ranking_by_cause(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    causes: Sequence[str] = CAUSES,
) -> DataFrame:
    """Rank the features for each cause of death, starting from the raw tables.

    Each cause's outputs are published atomically to a separate folder. Rerunning with the same
    ``out_dir`` keeps those folders and processes only the remaining causes.
    """
    output_root = resolve_output_folder(spark, out_dir, "rankings")
    folders = {cause: f"{output_root}/{quote(cause, safe=' ,')}" for cause in causes}

    def write_outputs(cause: str, study: Study, folder: str) -> None:
        sink_study(study, StudyFolders.under(folder))
        ranking = study.ranking_with_summary().withColumn("cause_name", lit(cause))
        ranking.select(*CAUSE_RANKING_SCHEMA.names).write.parquet(
            f"{folder}/importances"
        )
        top_feature = ranking.filter(col("importance_rank") == 1)
        write_feature_ranking(top_feature, f"{folder}/leading_feature")

    def publish_outputs(cause: str, study: Study) -> None:
        publish_atomically(spark, folders[cause], partial(write_outputs, cause, study))

    if pending := [
        cause for cause, folder in folders.items() if not exists(spark, folder)
    ]:
        fits = fit_forest_per_cause(_build_complete_panels(spark, data_dir, pending))
        studies = zip(fits, evaluate_fits(list(fits.values())))
        run_concurrently(spark, (partial(publish_outputs, *item) for item in studies))

    published_paths = [
        f"{folder}/importances" for folder in folders.values() if exists(spark, folder)
    ]
    if not published_paths:
        return create_local_df(spark, [], CAUSE_RANKING_SCHEMA)
    return spark.read.schema(CAUSE_RANKING_SCHEMA).parquet(*published_paths)


def top_feature_by_cause(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    causes: Sequence[str] = CAUSES,
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` features by importance for each cause, the study's main result."""
    ranking = study_ranking_by_cause(spark, data_dir, out_dir, causes)
    return ranking.filter(col("importance_rank") <= k)


def forecast_unlabelled_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict COPD mortality increases after the last labelled year from air quality data only."""
    output_root = resolve_output_folder(spark, out_dir, "forecast")
    training_df = _build_complete_panels(spark, data_dir, [COPD])[COPD]
    balance = compute_class_balance(training_df).first()
    forest = train_forest(rebalance(prepare_labelled_rows(training_df)))
    save_forest(
        spark,
        ForestWithEncoding(forest, balance.label_zero_class),
        f"{output_root}/model",
    )

    air = parse_air_records(
        read_air_quality_table(spark, data_dir).filter(is_parseable(FEATURES))
    )
    has_both_classes = lit(balance.label_one_rows > 0)
    unlabelled = air.filter((col("year_id") > LAST_YEAR) & has_both_classes)
    return store(
        forecast(load_forest(spark, f"{output_root}/model"), unlabelled),
        f"{output_root}/forecasts",
    )


def forecast(model: ForestWithEncoding, air: DataFrame) -> DataFrame:
    """Predict each parsed air row's probability of a mortality increase, for any label encoding."""
    rise_probability = col("probability")[1 - model.label_zero_class]
    return predict(model.forest, air).select(
        "line_no",
        "key_id",
        rise_probability.alias("rise_probability"),
        predicted_label(rise_probability).alias("predicted_class"),
    )


def _analyse_table(
    spark: SparkSession, data_dir: str, out_dir: str, settings: StudySettings
) -> Study:
    lines_path = table_path(data_dir, "panel_lines")
    return analyse(
        spark, lines_path, *StudyFolders.under(out_dir), f"{out_dir}/lines", settings
    )


def _build_complete_panels(
    spark: SparkSession, data_dir: str, causes: Sequence[str]
) -> dict[str, DataFrame]:
    panel = build_panel(
        read_mortality_table(spark, data_dir),
        read_air_quality_table(spark, data_dir),
        causes,
    )
    columns = ("cause_name", "row_id", "mortality_class", *FEATURES)
    return partition_by_cause(drop_incomplete_rows(panel).select(*columns), causes)
