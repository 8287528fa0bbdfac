"""Raking (iterative proportional fitting) of a contingency table."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit

from caretrail.operators.joins import broadcast_if_small
from caretrail.operators.ordered import group_and_order
from caretrail.sources.staging import releases_staged, stage

# Convergence threshold: once all adjustments are within rounding error, later iterations repeat.
ROUNDING_TOLERANCE = 1e-13


@releases_staged
def rake(
    cells: DataFrame,
    dimensions: Sequence[str],
    sample_col: str,
    population_col: str,
    sweeps: int,
) -> DataFrame:
    """Add a ``weight`` column that calibrates the sample margins to the population margins.

    ``cells`` has one row per combination of ``dimensions``, with sample and population counts.
    Each of up to ``sweeps`` iterations rescales the weights one dimension at a time, so that every
    category's weighted sample count equals its population count. Cells with a category that is
    missing from the sample are dropped.

    A weight is the product of one factor per category. The staged cells are never rewritten: each
    step runs one aggregation over them and updates only the factors.
    """
    cells = _encode_dimensions(stage(cells), dimensions, sample_col)
    code_cols = [f"_{name}" for name in dimensions]

    def compute_margin(code_col: str, counts: Column) -> np.ndarray:
        sums = cells.groupBy(code_col).agg(F.sum(counts)).toArrow()
        return np.bincount(*(column.to_numpy() for column in sums.columns))

    def build_weight() -> Column:
        arrays = [
            from_json(lit(str(factors[c].tolist())), "array<double>") for c in code_cols
        ]
        return reduce(mul, map(get, arrays, code_cols))

    targets = {name: compute_margin(name, col(population_col)) for name in code_cols}
    factors = {name: np.ones(len(target)) for name, target in targets.items()}
    for _ in range(sweeps):
        converged = True
        for name in code_cols:
            adjustment = targets[name] / compute_margin(
                name, col(sample_col) * build_weight()
            )
            factors[name] *= adjustment
            converged &= np.allclose(adjustment, 1, rtol=ROUNDING_TOLERANCE, atol=0)
        if converged:
            break
    return cells.withColumn("weight", build_weight()).drop(*code_cols)


def _encode_dimensions(
    cells: DataFrame, dimensions: Sequence[str], sample_col: str
) -> DataFrame:
    """Add a 0-based category code per dimension, dropping cells with an unsampled category."""
    sampled = cells.where(col(sample_col) > 0)
    categories = sampled.unpivot([], list(dimensions), "_of", "_value").distinct()
    indexed = broadcast_if_small(
        stage(group_and_order(categories, ["_of"], ["_value"]).numbered("_n").rows)
    )
    for name in dimensions:
        code = (col("_n") - 1).cast("int").alias(f"_{name}")
        code_lookup = indexed.where(col("_of") == name).select("_value", code)
        cells = cells.join(code_lookup, col(name).eqNullSafe(col("_value"))).drop(
            "_value"
        )
    return stage(cells)
