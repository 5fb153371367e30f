"""Test column expressions against plain Python equivalents."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingflow.functions import profile, scores
from ratingflow.functions.csv_fields import parse_strict_decimal
from tests.support import session_settings


def value():
    return F.col("value")


def evaluate(spark, expression, values, value_type="string"):
    df = spark.createDataFrame([(item,) for item in values], f"value {value_type}")
    return [row[0] for row in df.select(expression).collect()]


@settings(max_examples=5, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text(", aé😀", max_size=10), min_size=100, max_size=150
    )
)
def test_list_counts_match_python_split(spark, texts):
    counts = F.array(profile.category_count(value()), profile.friend_count(value()))
    expected = [[len(t.split(",")), len(t.split(", "))] if t else [0, 0] for t in texts]
    assert evaluate(spark, counts, texts) == expected


def test_friend_count_ignores_only_configured_placeholders(spark):
    texts = ["None", "None, a", None]
    assert evaluate(spark, profile.friend_count(value()), texts) == [1, 2, 0]
    assert evaluate(spark, profile.friend_count(value(), ["None"]), texts) == [0, 2, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_map_counts_and_sums(spark, ansi):
    maps = [
        None,
        {},
        {"a": None},
        {"compliments": 2, "Compliment": 3},
        {"a": 2**63 - 1, "b": 1},
    ]
    funcs = [profile.attribute_count, profile.map_value_sum, profile.compliment_count]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark, F.array(*(f(value()) for f in funcs)), maps, "map<string,bigint>"
        )
    assert actual == [[0, 0, 0], [0, 0, 0], [1, 0, 0], [2, 5, 2], [2, None, 0]]


def test_account_age(spark):
    ages = {
        None: 0,
        "": 0,
        "2010-06": 15,
        "20301": -5,
        "201": None,
        " 2010": None,
        "+201": None,
    }
    assert evaluate(spark, profile.account_age(value(), 2025), ages) == list(
        ages.values()
    )


def test_parse_strict_decimal_accepts_only_plain_decimals(spark):
    valid = {"4": 4.0, " 4.50  ": 4.5, "-0.5": -0.5, "+007": 7.0}
    invalid = [
        None,
        "",
        " ",
        "4.",
        ".5",
        "1e1",
        "4d",
        "NaN",
        "Infinity",
        '"4"',
        "\t4",
        "4 ",
        "４",
    ]
    assert evaluate(spark, parse_strict_decimal(value()), valid) == list(valid.values())
    assert evaluate(spark, parse_strict_decimal(value()), invalid) == [None] * len(
        invalid
    )


def test_error_on_boundary_falls_in_higher_bucket(spark):
    buckets = {3.0: 0, 3.999: 0, 2.0: 1, 5.0: 2, 0.0: 3, 7.0: 4, 1e300: 4}
    buckets |= dict.fromkeys([None, math.nan, math.inf, -math.inf])
    actual = evaluate(
        spark, scores.error_bucket(value(), F.lit(3.0)), buckets, "double"
    )
    assert actual == list(buckets.values())


def test_blend_requires_tree_score_but_not_cf_score(spark):
    values = [2.0, None, math.nan, math.inf]
    without_cf = evaluate(
        spark, scores.blend_scores(F.lit(4.0), value(), 0.75), values, "double"
    )
    assert without_cf == [3.5, 4, 4, 4]
    without_tree = evaluate(
        spark, scores.blend_scores(value(), F.lit(4.0), 0.75), values, "double"
    )
    assert without_tree == [2.5, None, None, None]
    with pytest.raises(ValueError, match="between 0 and 1"):
        scores.blend_scores(value(), value(), 80)
