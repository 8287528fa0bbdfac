"""Rate estimates with bootstrap confidence intervals, and rates adjusted for selection bias."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    stddev,
    xxhash64,
)

from caretrail.codes import DEFAULT_SEED
from caretrail.functions.outcomes import is_no_show
from caretrail.operators.raking import rake
from caretrail.plans.appointments import (
    filter_by_foreign_key,
    count_screenings_per_appointment,
)
from caretrail.plans.screenings import with_appointment
from caretrail.sources.dataset import Source, open_dataset

RESAMPLES = 500
RAKING_DIMENSIONS = ("gender", "ethnicity", "education_level")
RAKING_ITERATIONS = 20


def no_show_rate_intervals(
    spark: SparkSession,
    source: Source,
    resamples: int = RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate no-show rates by coverage type with 95% bootstrap confidence intervals.

    Uses a patient-level Poisson bootstrap: each patient gets a Poisson(1) weight in each resample.
    Patients with the same visit and no-show counts are interchangeable, and a sum of Poisson draws
    is also Poisson, so each such group needs only one draw per resample, which keeps it cheap.
    """
    data = open_dataset(spark, source)
    patient_counts = (
        data.raw("appointment")
        .join(data.dimension("insurance_type", "coverage_type"), "insurance_plan_id")
        .groupBy("coverage_type", "patient_id")
        .agg(count("*").alias("visits"), count_if(is_no_show()).alias("missed"))
    )
    group_by = ("coverage_type", "visits", "missed")
    patient_groups = (
        filter_by_foreign_key(data, patient_counts, "patient")
        .groupBy(*group_by)
        .agg(count("*").alias("n"))
    )
    draws = _sample_poisson(col("n"), xxhash64(lit(seed), *group_by), resamples)
    return (
        patient_groups.select("*", posexplode(draws).alias("resample", "drawn"))
        .groupBy("coverage_type", "resample")
        .agg(
            F.sum("n").alias("patients"),
            expr("sum(n * visits)").alias("appointments"),
            expr("sum(n * missed) / sum(n * visits)").alias("no_show_rate"),
            expr("try_divide(sum(drawn * missed), sum(drawn * visits))").alias("rate"),
        )
        .groupBy("coverage_type", "patients", "appointments", "no_show_rate")
        .agg(
            # Floating-point sums are order-dependent, so round to keep reruns reproducible.
            F.round(stddev("rate"), 12).alias("std_error"),
            percentile("rate", 0.025).alias("low"),
            percentile("rate", 0.975).alias("high"),
        )
    )


def _sample_poisson(mean: Column, seed: Column, size: int) -> Column:
    """Return an array of ``size`` Poisson samples, seeded per row for deterministic results."""

    @pandas_udf("array<long>")
    def draw_samples(means: pd.Series, seeds: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        return pd.Series(
            [rng.poisson(mean, size) for rng, mean in zip(generators, means)]
        )

    return draw_samples(mean, seed)


def raked_abnormal_rate(
    spark: SparkSession, source: Source, iterations: int = RAKING_ITERATIONS
) -> DataFrame:
    """Estimate the share of patients with an abnormal result, raked to the registered population.

    Raking (iterative proportional fitting) weights screened patients to match the gender, ethnicity
    and education marginals of all patients. Patients in a category with no screened patients cannot
    be represented and are excluded from the target. Null is treated as its own category.
    """
    data = open_dataset(spark, source)
    screened_patients = (
        with_appointment(data, count_screenings_per_appointment(data), "patient_id")
        .groupBy("patient_id")
        .agg(F.sum("abnormal").alias("findings"))
    )
    cells = (
        data.dimension("patient", *RAKING_DIMENSIONS)
        .join(screened_patients, "patient_id", "left")
        .groupBy(*RAKING_DIMENSIONS)
        .agg(
            count("*").alias("registered"),
            count("findings").alias("screened"),
            expr("count_if(findings > 0)").alias("abnormal"),
        )
    )
    weighted_cells = rake(
        cells, RAKING_DIMENSIONS, "screened", "registered", iterations
    )
    measure_columns = ["registered", "screened", "abnormal", "weight"]
    return (
        weighted_cells.unpivot(
            measure_columns, list(RAKING_DIMENSIONS), "group_column", "group_value"
        )
        .groupBy("group_column", "group_value")
        .agg(
            F.sum("registered").alias("target_patients"),
            F.sum("screened").alias("screened_patients"),
            expr("sum(screened * weight)").alias("weight_sum"),
            expr("sum(abnormal) / sum(screened)").alias("crude_rate"),
            expr("sum(abnormal * weight) / sum(screened * weight)").alias("raked_rate"),
        )
    )
