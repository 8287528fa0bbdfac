from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import expr, lit

from caretrail.functions.dates import age_group, age_in_years, parse_day, rounded_age
from caretrail.functions.numbers import percent, percent_text, rounded_ratio
from caretrail.functions.risk import risk_tier, tier_color
from tests.awkward import MALFORMED_DATES
from tests.support import collect_tuples


def apply(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [value for (value,) in df.select(function("x")).collect()]


def fractions(spark):
    return spark.range(1, 201).selectExpr(
        "explode(sequence(-id, 2 * id)) AS n", "id AS d"
    )


def test_parse_day_accepts_only_valid_iso_dates(spark):
    assert set(apply(spark, parse_day, "string", MALFORMED_DATES)) == {None}
    dates = [date(2024, 2, 29), date(1, 1, 1), date(9999, 12, 31)]
    assert apply(spark, parse_day, "string", map(str, dates)) == dates


@pytest.mark.parametrize(
    "born, on, years",
    [
        ("2000-02-29", "2021-02-28", 20),
        ("2000-02-29", "2021-03-01", 21),
        ("2000-02-29", "2024-02-29", 24),
        ("2026-01-01", "2025-06-01", 0),
        ("2027-06-01", "2025-06-01", -2),
    ],
)
def test_age_in_years_counts_completed_years(spark, born, on, years):
    assert spark.range(1).select(age_in_years(lit(born), lit(on))).first()[0] == years


def test_rounded_age_matches_python_round(spark):
    birth_date = date(1950, 1, 1)
    dates = [birth_date + timedelta(n) for n in range(-2000, 50000)]
    ages = apply(
        spark, lambda date_col: rounded_age(lit(birth_date), date_col), "date", dates
    )
    assert ages == [round((as_of - birth_date).days / 365.25, 1) for as_of in dates]


def test_age_group_upper_bounds_are_inclusive(spark):
    ages = [0.0, 0.1, 29.0, 29.1, 64.0, 64.1, 200.0, 200.1, None]
    expected = [None, "21–29", "21–29", "30–39", "50–64", "65+", "65+", None, None]
    assert apply(spark, age_group, "double", ages) == expected


@pytest.mark.parametrize("rule", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_percent_matches_decimal_rounding(spark, rule):
    result = fractions(spark).select(
        "*", percent("n", "d", half_even=rule == ROUND_HALF_EVEN)
    )
    for n, d, value in result.collect():
        assert value == float((Decimal(100 * n) / d).quantize(Decimal("0.1"), rule))


def test_rounded_ratio_handles_large_counts_and_zero_denominator(spark):
    df = spark.createDataFrame([(9 * 10**18, 4 * 10**18), (1, 0)], "n long, d long")
    assert collect_tuples(df.select(rounded_ratio("n", "d", 1))) == [(2.3,), (None,)]


def test_percent_text_matches_python_formatting(spark):
    result = fractions(spark).select("*", percent_text(expr("n / d")))
    assert all(text == f"{n / d:.1%}" for n, d, text in result.collect())
    assert apply(spark, percent_text, "double", [12.5, None]) == ["1250.0%", "—"]


def test_risk_tier_lower_bounds_are_inclusive(spark):
    tiers = apply(spark, risk_tier, "double", [0.0999, 0.1, 0.2, None])
    assert tiers == ["Low Risk", "Moderate Risk", "High Risk", None]
    assert apply(spark, tier_color, "string", tiers) == ["green", "orange", "red", None]
