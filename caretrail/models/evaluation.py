"""Exact binary classification metrics for a 0/1 label, with each row weighted by ``copies``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, negative, struct

from caretrail.functions.columns import coalesce_zero
from caretrail.models.encoding import COPIES_COLUMN
from caretrail.operators.ordered import group_and_order
from caretrail.sources.staging import create_literal_df

# A row is predicted positive when its probability is above this threshold.
DECISION_THRESHOLD = 0.5


def ranking_curve(
    scored_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    score: str = "probability",
) -> DataFrame:
    """Return one row per group and distinct ``score``, treating each score as a threshold.

    ``positives`` and ``negatives`` count the rows with exactly that score; ``true_positives`` and
    ``false_positives`` are cumulative counts of the rows at or above it.
    """
    counts_df = scored_df.groupBy(*group_cols, col(score).alias("score")).agg(
        expr(f"sum({COPIES_COLUMN} * {label_col})").alias("positives"),
        expr(f"sum({COPIES_COLUMN} * (1 - {label_col}))").alias("negatives"),
    )
    return (
        group_and_order(
            counts_df.withColumn("descending", negative("score")),
            group_cols,
            ["descending"],
        )
        .running_sum(true_positives=col("positives"), false_positives=col("negatives"))
        .rows.drop("descending")
    )


def summarise_curve(
    curve_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Aggregate a ``ranking_curve`` into one row of metrics per group.

    ``auc`` is the fraction of positive-negative pairs ranked correctly, with ties counting half.
    ``average_precision`` is the mean precision at each positive's score, without interpolation.
    The true and false positive rates treat scores above ``threshold`` as predicted positive.
    """
    concordant_pairs = "sum(negatives * (true_positives - positives / 2))"
    precision = "true_positives / (true_positives + false_positives)"
    prediction_sql = f"int(score > {threshold!r}D)"
    metrics = {
        "n_rows": "sum(positives + negatives)",
        "n_positives": "sum(positives)",
        "mean_score": "sum(score * (positives + negatives)) / sum(positives + negatives)",
        "auc": f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        "average_precision": f"sum(positives * ({precision})) / greatest(sum(positives), 1)",
        "true_positive_rate": f"try_divide(sum({prediction_sql} * positives), sum(positives))",
        "false_positive_rate": f"try_divide(sum({prediction_sql} * negatives), sum(negatives))",
    }
    return curve_df.groupBy(*group_cols).agg(
        *[expr(sql).alias(name) for name, sql in metrics.items()]
    )


def compute_ranking_metrics(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``summarise_curve`` metrics from the ``probability`` column."""
    return summarise_curve(ranking_curve(scored_df, label_col, group_cols), group_cols)


def confusion_counts(
    scored_df: DataFrame, label_col: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return all four confusion matrix cells as ``actual``, ``predicted`` and ``n``, even if 0."""
    prediction_sql = f"int(probability > {threshold!r}D)"
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            coalesce_zero(
                expr(
                    f"sum({COPIES_COLUMN}) FILTER (WHERE {label_col} = {actual} AND {prediction_sql} = {predicted})"
                )
            ).alias("n"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return scored_df.agg(array(*cells).alias("cells")).select(inline("cells"))


def report_by_class(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 from ``confusion_counts``.

    A metric whose denominator is zero is reported as 0.
    """
    counts = {(actual, predicted): n for actual, predicted, n in confusion_df.collect()}
    total = sum(counts.values())
    support = [counts[c, 0] + counts[c, 1] for c in (0, 1)]
    predicted = [counts[0, c] + counts[1, c] for c in (0, 1)]
    accuracy = _safe_divide(counts[0, 0] + counts[1, 1], total)
    class_metrics = [
        (
            _safe_divide(counts[c, c], predicted[c]),
            _safe_divide(counts[c, c], support[c]),
            _safe_divide(2 * counts[c, c], predicted[c] + support[c]),
        )
        for c in (0, 1)
    ]
    rows = [
        (str(c), support[c], counts[c, 0], counts[c, 1], *class_metrics[c], accuracy)
        for c in (0, 1)
    ]
    for name, (w0, w1) in {"macro avg": (1, 1), "weighted avg": support}.items():
        means = [
            _safe_divide(w0 * metric0 + w1 * metric1, w0 + w1)
            for metric0, metric1 in zip(*class_metrics)
        ]
        rows.append((name, total, *predicted, *means, accuracy))
    return create_literal_df(
        confusion_df.sparkSession,
        rows,
        "label string, support long, predicted_0 long, predicted_1 long,"
        " precision_score double, recall_score double, f1_score double, accuracy double",
    )


def _safe_divide(numerator: float, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
