"""Feature encoding fitted before training: scaling statistics, category values and class counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, struct, when

from caretrail.operators.joins import broadcast_if_small
from caretrail.operators.ordered import group_and_order
from caretrail.sources.staging import create_literal_df, stage

# Each training row is stored once, with its frequency weight in this column.
COPIES_COLUMN = "copies"
FOLD_COLUMN = "fold"
WEIGHT_COLUMN = "_weight"

# Category values become model parameters, so they must fit in driver memory.
MAX_TERMS = 200_000


class FeatureSpec(NamedTuple):
    """Feature and label columns of a training table. All must be non-null; the label is 0 or 1."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str


class Term(NamedTuple):
    """One element of the feature vector: a numeric feature or a one-hot indicator."""

    column: str
    value: str | None = None

    @property
    def name(self) -> str:
        return self.column if self.value is None else f"{self.column}_{self.value}"


@dataclass(frozen=True)
class Encoding:
    """Standardisation and one-hot encoding parameters. Unseen category values get no indicator."""

    label: str
    class_sizes: list[int]
    means: dict[str, float]
    deviations: dict[str, float]
    values: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, feature_spec: FeatureSpec) -> "Encoding":
        """Fit the encoding in one pass, using the population standard deviation (1 if it is 0)."""
        stats = (
            _aggregate_category_stats(df, feature_spec).limit(MAX_TERMS + 1).collect()
        )
        if len(stats) > MAX_TERMS:
            raise ValueError(
                f"{feature_spec.categorical} have over {MAX_TERMS} values: not categories"
            )
        return cls._from_totals(stats, feature_spec)

    @classmethod
    def fit_without_each_fold(
        cls, df: DataFrame, feature_spec: FeatureSpec, n_folds: int
    ) -> list["Encoding"]:
        """Fit one encoding per fold in a single pass, each with that fold held out."""
        stats = _aggregate_category_stats(df, feature_spec, FOLD_COLUMN).collect()
        train_stats_per_fold = (
            [row for row in stats if row[FOLD_COLUMN] != fold]
            for fold in range(n_folds)
        )
        return [
            cls._from_totals(train_stats, feature_spec)
            for train_stats in train_stats_per_fold
        ]

    @classmethod
    def _from_totals(cls, stats: list[Row], feature_spec: FeatureSpec) -> "Encoding":
        overall_stats = [
            row
            for row in stats
            if all(row[c] is None for c in feature_spec.categorical)
        ]

        def get_stat_values(stat_name: str) -> list:
            return [row[stat_name] for row in overall_stats if row["n"]] or [0]

        n = sum(get_stat_values("n"))
        positives = sum(get_stat_values("positives"))
        means = {
            x: sum(get_stat_values(f"sum_{x}")) / max(n, 1)
            for x in feature_spec.numeric
        }
        variances = {
            x: sum(get_stat_values(f"squares_{x}")) / max(n, 1) - mean**2
            for x, mean in means.items()
        }
        # Floating-point error can give a constant column a tiny variance, so also check its range.
        ranges = {
            x: max(get_stat_values(f"max_{x}")) - min(get_stat_values(f"min_{x}"))
            for x in means
        }
        non_constant_cols = [x for x in means if ranges[x] > 0 and variances[x] > 0]
        return cls(
            label=feature_spec.label,
            class_sizes=[n - positives, positives],
            means=means,
            deviations={
                x: math.sqrt(variances[x]) if x in non_constant_cols else 1.0
                for x in means
            },
            values={
                c: sorted({row[c] for row in stats} - {None})
                for c in feature_spec.categorical
            },
        )

    @property
    def inputs(self) -> FeatureSpec:
        return FeatureSpec(tuple(self.means), tuple(self.values), self.label)

    @property
    def terms(self) -> list[Term]:
        """Numeric terms, followed by each categorical column's indicators in code point order."""
        indicators = [
            Term(c, value) for c, values in self.values.items() for value in values
        ]
        return [*map(Term, self.means), *indicators]

    def standardised_sql(self, column: str) -> str:
        return f"({column} - {self.means[column]!r}D) / {self.deviations[column]!r}D"

    def standardised(self, column: str) -> Column:
        return expr(self.standardised_sql(column))

    def numbering(self, spark: SparkSession) -> DataFrame:
        """Return the index that ``build_category_index`` would produce for the training data."""
        rows = [
            (term, position)
            for position, term in enumerate(self.terms)
            if term.value is not None
        ]
        return create_literal_df(
            spark, rows, "term struct<column:string,value:string>, position int"
        )

    @property
    def class_weights(self) -> list[float]:
        """Per-row weight for each class, chosen so that both classes have equal total weight."""
        return [sum(self.class_sizes) / (2 * max(n, 1)) for n in self.class_sizes]

    def class_weight(self) -> Column:
        negative_weight, positive_weight = self.class_weights
        return when(col(self.label) == 1, positive_weight).otherwise(negative_weight)


def build_category_index(df: DataFrame, feature_spec: FeatureSpec) -> DataFrame:
    """Map each categorical ``term`` to its ``position`` in a staged table with no size limit."""
    terms = posexplode(array(*map(_term_struct, feature_spec.categorical))).alias(
        "block", "term"
    )
    numbered_terms = group_and_order(
        df.select(terms).distinct(), [], ["block", "term"]
    ).numbered("number")
    position = (
        (col("number") + (len(feature_spec.numeric) - 1)).cast("int").alias("position")
    )
    return stage(numbered_terms.rows.select("term", position))


def with_one_hot_positions(
    df: DataFrame, categorical_cols: Sequence[str], index_df: DataFrame
) -> DataFrame:
    """Add ``hot_positions``, the indices of each row's active one-hot indicators."""
    index_df = broadcast_if_small(index_df)
    position_cols = [f"_{name}_at" for name in categorical_cols]
    for name, position_col in zip(categorical_cols, position_cols):
        df = df.join(
            index_df.toDF("_term", position_col),
            _term_struct(name) == col("_term"),
            "left",
        )
        df = df.drop("_term")
    return df.withColumn(
        "hot_positions", array(*position_cols).cast("array<int>")
    ).drop(*position_cols)


def _term_struct(column: str) -> Column:
    return struct(lit(column).alias("column"), col(column).alias("value"))


def _aggregate_category_stats(
    df: DataFrame, feature_spec: FeatureSpec, *group_cols: str
) -> DataFrame:
    """Aggregate counts and moments per category value, and overall (all category columns null)."""
    copies = col(COPIES_COLUMN)
    aggregations = {
        "n": (F.sum, copies),
        "positives": (F.sum, copies * col(feature_spec.label)),
    }
    for name in feature_spec.numeric:
        x = col(name).cast("double")
        aggregations[f"sum_{name}"] = (F.sum, copies * x)
        aggregations[f"squares_{name}"] = (F.sum, copies * x * x)
        aggregations[f"min_{name}"] = (F.min, x)
        aggregations[f"max_{name}"] = (F.max, x)
    key_cols = [*group_cols, *feature_spec.categorical]
    agg_exprs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()
    ]
    stats_df = df.groupBy(*key_cols).agg(*agg_exprs)
    if not feature_spec.categorical:
        return stats_df
    grouping_sets = [
        list(group_cols),
        *[[*group_cols, name] for name in feature_spec.categorical],
    ]
    grouped_stats = stats_df.groupingSets(grouping_sets, *key_cols)
    return grouped_stats.agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()]
    )
