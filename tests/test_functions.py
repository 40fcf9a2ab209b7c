import math

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from panelrisk.frames import create_local_df
from panelrisk.functions import keys, numbers
from panelrisk.functions.draws import poisson_count, uniform_draw
from panelrisk.functions.labels import (
    positive_score,
    predicted_label,
    rate_increase_label,
)
from panelrisk.functions.stats import information_gain, pearson


def evaluate(spark, expression: Column, inputs: list) -> list:
    return [
        row[0]
        for row in create_local_df(spark, zip(inputs), "x string")
        .select(expression)
        .collect()
    ]


def test_normalize_place_name_removes_footnotes_without_trimming(spark):
    cases = {
        "Ash County": "ash county",
        "ÉLAN County\twith Fen": "élan county",
        "Ash County\N{NO-BREAK SPACE}with Fen": "ash county",
        "Añil County\N{IDEOGRAPHIC SPACE}x": "añil county",
        "Ash County\nsecond line": "ash county",
        " Ash County ": " ash county ",
        "\tAsh County": None,
        "\N{NO-BREAK SPACE}Ash": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, keys.normalize_place_name("x"), list(cases)) == list(
        cases.values()
    )
    has_name_flags = evaluate(spark, keys.has_name("x"), list(cases))
    assert [bool(flag) for flag in has_name_flags] == [
        name is not None for name in cases.values()
    ]


def test_mortality_and_air_join_keys_match(spark):
    state, year = lit("North Vale"), lit(1980)
    mortality_key = keys.mortality_key(year, keys.county_key(state, "x"))
    expected = ["1980, north vale, ash county", None]
    assert evaluate(spark, mortality_key, ["Ash County", None]) == expected
    assert evaluate(spark, keys.air_key(year, state, "x"), ["ASH", None]) == expected


def test_only_plain_decimals_are_parsed(spark):
    valid = {"12": 12.0, "-999": -999.0, "007.50": 7.5}
    invalid = [None, "", " 1", "1 ", "1\n", "+1", "1.", ".5", "1e3", "NaN", "N/A", "١٢"]
    inputs = [*valid, *invalid]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(spark, numbers.parse_plain_decimal("x"), inputs) == expected
    assert evaluate(spark, numbers.is_plain_decimal("x"), inputs) == [
        x in valid for x in inputs
    ]


def test_parse_year_requires_exactly_four_digits(spark):
    inputs = ["1999", "1999.0", "199", "19999", "1999\n", "Year", None]
    assert evaluate(spark, numbers.parse_year("x"), inputs) == [1999, *[None] * 6]


def test_rate_increase_label_requires_strictly_higher_rate(spark):
    pairs = [(1.0, 2.0), (2.0, 2.0), (2.0, 1.0)]
    pairs += [(None, 1.0), (1.0, None), (1.0, math.nan), (math.nan, 1.0)]
    rates_df = create_local_df(spark, pairs, "mx double, n_mx double")
    assert [
        row[0] for row in rates_df.select(rate_increase_label("mx", "n_mx")).collect()
    ] == [1] + [0] * 6


def test_score_at_default_cutoff_predicts_label_zero(spark):
    scored_df = create_local_df(
        spark, [([0.5, 0.5],), ([0.4, 0.6],)], "probability array<double>"
    )
    predictions = scored_df.select(
        predicted_label(positive_score("probability"))
    ).collect()
    assert [row[0] for row in predictions] == [0, 1]


def test_draws_are_uniform_and_independent_across_purposes_and_seeds(spark):
    draws = [
        uniform_draw(*args, "id") for args in (("split", 1), ("fold", 1), ("split", 2))
    ]
    values = np.array(spark.range(20_000).select(*draws).collect())
    assert values.min() >= 0 and values.max() < 1
    assert np.abs(np.histogram(values[:, 0], 10, (0, 1))[0] - 2_000).max() < 200
    assert np.abs(np.corrcoef(values.T) - np.eye(3)).max() < 0.03


@pytest.mark.parametrize("rate", [0.0, 0.3, 2.5, 900.0])
def test_poisson_count_mean_and_variance_equal_rate(spark, rate):
    quantiles = (col("id") + 0.5) / 5_000
    counts = np.array(
        spark.range(5_000).select(poisson_count(quantiles, lit(rate))).collect()
    )
    assert counts.mean() == pytest.approx(rate, rel=0.002)
    assert counts.var() == pytest.approx(rate, rel=0.01)


def test_pearson_is_null_for_constant_column(spark):
    df = spark.range(0, 1_000, numPartitions=7).withColumn(
        "constant", col("id") * 0 + 0.1
    )
    correlations = df.agg(pearson("id", "constant"), pearson("id", -col("id"))).first()
    assert tuple(correlations) == (None, pytest.approx(-1))


def test_information_gain_is_in_bits(spark):
    splits = [(4, 4, 4, 8), (2, 4, 4, 8), (4, 8, 4, 8)]
    gains = (information_gain(*map(lit, counts)) for counts in splits)
    assert tuple(spark.range(1).select(*gains).first()) == pytest.approx((1, 0, 0))
