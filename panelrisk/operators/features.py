"""Feature columns, feature vectors and feature rankings."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, row_number, when

from panelrisk.functions.labels import feature_name
from panelrisk.functions.numbers import nan_to_null
from panelrisk.schemas import FEATURES


def is_complete(columns: Sequence[str] = FEATURES) -> Column:
    """Return whether a row has no null or NaN features."""
    return F.expr(
        " AND ".join(f"nanvl(`{name}`, NULL) IS NOT NULL" for name in columns)
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Drop rows with any null or NaN feature."""
    return df.dropna(subset=list(columns))


def select_training_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the class and features cast to double."""
    cast_exprs = (
        f"CAST({name} AS DOUBLE) AS {name}" for name in ("mortality_class", *FEATURES)
    )
    return df.selectExpr(*keep, *cast_exprs)


def melt_features(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot the features into (``feature_index``, ``value``) rows, converting NaN to null."""
    exploded = posexplode(array(*columns)).alias("feature_index", "value")
    return df.select(*keep, exploded).withColumn("value", nan_to_null("value"))


def replace_feature_value(df: DataFrame, value: Column) -> DataFrame:
    """Replace the feature at each row's ``feature_index`` with ``value``."""
    replacements = (
        when(col("feature_index") == index, value) for index in range(len(FEATURES))
    )
    return df.withColumns(
        {name: expr.otherwise(col(name)) for name, expr in zip(FEATURES, replacements)}
    )


def add_feature_names(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``feature``, the column name for each row's ``feature_index``."""
    return df.withColumn("feature", feature_name("feature_index", columns))


def aggregate_by_feature(
    df: DataFrame,
    aggregations: Sequence[Column],
    columns: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply aliased ``aggregations`` over ``value``, returning one row per group and ``feature``."""
    aggregated_df = (
        melt_features(df, ["*"], columns)
        .groupBy(*by, "feature_index")
        .agg(*aggregations)
    )
    agg_cols = aggregated_df.columns[len(by) + 1 :]
    return add_feature_names(aggregated_df, columns).select(*by, "feature", *agg_cols)


def rank_features(
    df: DataFrame,
    by: Sequence[str] = (),
    k: int | None = None,
    measure: str = "importance",
    decimals: int = 12,
) -> DataFrame:
    """Add ``<measure>_rank`` to a DataFrame with one row per group and feature; keep the top ``k``.

    Rank 1 is the highest value. Values are rounded to ``decimals`` places, ties are broken by
    ``feature_index``, and nulls sort last.
    """
    window = Window.partitionBy(*by).orderBy(
        F.round(measure, decimals).desc(), "feature_index"
    )
    ranked_df = df.withColumn(f"{measure}_rank", row_number().over(window))
    return ranked_df if k is None else ranked_df.filter(col(f"{measure}_rank") <= k)


def build_feature_assembler(columns: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build a stage that assembles unscaled ``columns`` into ``features`` and fails on missing values."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def build_category_indexer(
    df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the vector column ``features``."""
    return build_feature_assembler(columns).transform(df)


def category_indexer(max_categories: int = 2) -> VectorIndexer:
    """Build a stage that indexes low-cardinality features as categorical, mapping zero to index 0."""
    return VectorIndexer(
        inputCol="features", outputCol="indexed_features", maxCategories=max_categories
    )


def index_categorical(
    df: DataFrame, max_categories: int = 2
) -> tuple[DataFrame, list[int]]:
    """Add ``indexed_features`` from ``features``, and also return the categorical feature indices."""
    if df.isEmpty():
        return df.withColumn("indexed_features", col("features")), []
    model = category_indexer(max_categories).fit(df)
    return model.transform(df), sorted(model.categoryMaps)
