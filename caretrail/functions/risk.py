"""Rule-based additive no-show score, and risk tiers for any probability."""

from pyspark.sql import Column

from caretrail.functions.columns import ColumnOrName, as_column, first_match, map_lookup
from caretrail.functions.numbers import clamp

# Percentage points of no-show risk.
COVERAGE_POINTS = {
    "Medicare": 9,
    "Private": 10,
    "ACA": 14,
    "CHIP": 15,
    "Medicaid": 18,
    "Self-Pay": 26,
}
OTHER_COVERAGE_POINTS = 15
FACILITY_POINTS = {
    "Private Practice": -3,
    "Hospital Outpatient": -2,
    "Academic Outpatient": -1,
    "Reproductive Health Clinic": 2,
    "Community Health Center": 4,
    "FQHC": 6,
}
POINTS_UNDER_AGE = {30: 8, 40: 4}
EDUCATION_POINTS = {"Less than High School": 5, "High School": 5}
POINTS_RANGE = (4, 45)

# (tier name, colour, inclusive minimum probability)
RISK_TIERS = (
    ("Low Risk", "green", 0.0),
    ("Moderate Risk", "orange", 0.10),
    ("High Risk", "red", 0.20),
)


def compute_risk_points(age: ColumnOrName) -> Column:
    """Compute a non-null risk score from age, coverage type, facility type and education level."""
    age = as_column(age)
    total_points = (
        map_lookup(COVERAGE_POINTS, "coverage_type", OTHER_COVERAGE_POINTS)
        + map_lookup(FACILITY_POINTS, "facility_type", 0)
        + first_match(
            {points: age < limit for limit, points in POINTS_UNDER_AGE.items()}, 0
        )
        + map_lookup(EDUCATION_POINTS, "education_level", 0)
    )
    return clamp(total_points, *POINTS_RANGE)


def risk_tier(probability: ColumnOrName) -> Column:
    """Return the risk tier name, or null if the probability is null."""
    probability = as_column(probability)
    return first_match(
        {name: probability >= threshold for name, _, threshold in reversed(RISK_TIERS)}
    )


def tier_color(tier: ColumnOrName) -> Column:
    return map_lookup({name: color for name, color, _ in RISK_TIERS}, tier)
