"""A shallow, class-balanced decision tree, represented as readable rules.

Each level takes one aggregation, which counts both classes per leaf and feature value. Cumulative
sums then score every candidate split. The trees for all folds are grown in the same pass.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from caretrail.functions.columns import map_lookup
from caretrail.models.encoding import COPIES_COLUMN, FOLD_COLUMN, Encoding, FeatureSpec
from caretrail.models.training_set import NO_FOLD, TrainingSet
from caretrail.sources.staging import releases_staged

MAX_DEPTH = 4
MIN_LEAF_ROWS = 20

_LEAF_KEY = ("left_out", "leaf_id")
# The feature index, and either its numeric value or the one-hot index of its category.
_SPLIT_KEY = ("input", "value")


@dataclass(frozen=True)
class Split:
    """A node testing ``<= operand`` (numeric) or ``== operand`` (categorical). Leaves are probabilities."""

    feature: str
    operand: float | str
    met: "Split | float"
    unmet: "Split | float"


class Condition(NamedTuple):
    feature: str
    comparison: str
    operand: str


@dataclass(frozen=True)
class TreeModel:
    """A decision tree with root ID 1, where node n has children 2n (condition met) and 2n + 1."""

    root: Split | float

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` to a batch or streaming DataFrame."""
        return df.withColumn(
            "probability",
            _build_tree_expression(self.root, 1, lambda _, probability: probability),
        )

    def leaf_id(self) -> Column:
        return _build_tree_expression(self.root, 1, lambda node_id, _: node_id)

    def rules(self) -> Iterator[tuple[int, list[Condition], float]]:
        """Yield each leaf's ID, the conditions on its decision path, and its probability."""
        stack = [(1, [], self.root)]
        while stack:
            node_id, conditions, node = stack.pop()
            if not isinstance(node, Split):
                yield node_id, conditions, node
                continue
            operators = ("=", "!=") if isinstance(node.operand, str) else ("<=", ">")
            for offset, (operator, child) in enumerate(
                zip(operators, (node.met, node.unmet))
            ):
                condition = Condition(node.feature, operator, str(node.operand))
                stack.append((2 * node_id + offset, [*conditions, condition], child))

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, model_dict: dict) -> "TreeModel":
        def parse_node(node: dict | float) -> Split | float:
            if not isinstance(node, dict):
                return node
            return Split(
                **node
                | {branch: parse_node(node[branch]) for branch in ("met", "unmet")}
            )

        return cls(parse_node(model_dict["root"]))


@releases_staged
def fit_tree(df: DataFrame, feature_spec: FeatureSpec) -> TreeModel:
    """Fit a single tree on all rows of a staged DataFrame."""
    return fit_trees(TrainingSet.of(df, feature_spec), [NO_FOLD])[NO_FOLD]


def fit_trees(
    training_set: TrainingSet,
    folds: Sequence[int],
    max_depth: int = MAX_DEPTH,
    min_leaf_rows: int = MIN_LEAF_ROWS,
) -> dict[int, TreeModel]:
    """Fit one tree per held-out fold, evaluating every threshold by weighted Gini impurity.

    Thresholds are unscaled values from the training data. Only integer counts are summed,
    so the result does not depend on how the data is partitioned.
    """
    class_sizes = {fold: training_set.encodings[fold].class_sizes for fold in folds}
    active_trees = {fold: TreeModel(0.5) for fold in folds if all(class_sizes[fold])}
    trees = {
        fold: TreeModel(float(class_sizes[fold][1] > 0)) for fold in folds
    } | active_trees
    for depth in range(max_depth):
        if not active_trees:
            break
        counts_df = _count_classes_per_value(training_set, active_trees).where(
            col("leaf_id") >= 2**depth
        )
        splits = {}
        for split_row in _find_best_splits(training_set, counts_df, min_leaf_rows):
            splits.setdefault(split_row.left_out, {})[split_row.leaf_id] = _as_split(
                split_row, training_set.encoding
            )
        active_trees = {
            fold: TreeModel(_apply_splits(trees[fold].root, 1, splits[fold]))
            for fold in splits
        }
        trees |= active_trees
    return trees


def _count_classes_per_value(
    training_set: TrainingSet, trees: Mapping[int, TreeModel]
) -> DataFrame:
    """Count each tree's training rows per class (``n0``, ``n1``) by leaf and feature value.

    The trees mostly agree, so rows are pre-aggregated by their leaf IDs across all trees.
    """
    numeric_cols, categorical_cols, label_col = training_set.encoding.inputs
    value_exprs = [
        *numeric_cols,
        *(f"hot_positions[{i}]" for i in range(len(categorical_cols))),
    ]
    feature_stack_args = [f"{i}, double({expr})" for i, expr in enumerate(value_exprs)]
    leaf_cols = [f"leaf{i}" for i in range(len(trees))]
    tree_stack_args = ", ".join(
        f"{fold}, {leaf_col}" for fold, leaf_col in zip(trees, leaf_cols)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n0", "n1")]
    return (
        training_set.rows.withColumns(
            {
                leaf_col: tree.leaf_id()
                for leaf_col, tree in zip(leaf_cols, trees.values())
            }
        )
        .selectExpr(
            FOLD_COLUMN,
            *leaf_cols,
            f"{COPIES_COLUMN} * (1 - {label_col}) AS n0",
            f"{COPIES_COLUMN} * {label_col} AS n1",
            f"stack({len(feature_stack_args)}, {', '.join(feature_stack_args)}) AS ({', '.join(_SPLIT_KEY)})",
        )
        .groupBy(FOLD_COLUMN, *leaf_cols, *_SPLIT_KEY)
        .agg(*sum_exprs)
        .selectExpr(
            "*", f"stack({len(trees)}, {tree_stack_args}) AS ({', '.join(_LEAF_KEY)})"
        )
        .where(f"{FOLD_COLUMN} <> left_out")
        .groupBy(*_LEAF_KEY, *_SPLIT_KEY)
        .agg(*sum_exprs)
    )


def _find_best_splits(
    training_set: TrainingSet, counts_df: DataFrame, min_leaf_rows: int
) -> list[Row]:
    """Return the best split and its child probabilities for each leaf whose impurity can be reduced.

    Each window partition holds one row per distinct feature value, such as each age or lead time.
    """
    feature_window = Window.partitionBy(*_LEAF_KEY, "input")
    cumulative_window = feature_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_numeric = col("input") < len(training_set.encoding.means)
    branch_counts = {}
    for count_col in ("n0", "n1"):
        met_count = when(
            is_numeric, F.sum(count_col).over(cumulative_window)
        ).otherwise(col(count_col))
        branch_counts |= {
            f"met_{count_col}": met_count,
            f"unmet_{count_col}": F.sum(count_col).over(feature_window) - met_count,
        }

    # Only the ratio of the class weights matters, so the negative class has weight 1.
    class_weights = {
        fold: encoding.class_weights
        for fold, encoding in training_set.encodings.items()
    }
    weight_ratios = {
        fold: positive / negative
        for fold, (negative, positive) in class_weights.items()
    }
    branch_probs = {
        branch: F.expr(f"ratio * {branch}_n1 / ({branch}_n0 + ratio * {branch}_n1)")
        for branch in ("met", "unmet")
    }
    half_impurity = F.expr("met_n0 * met + unmet_n0 * unmet")
    return (
        counts_df.repartition(*_LEAF_KEY)
        .withColumns(branch_counts | {"ratio": map_lookup(weight_ratios, "left_out")})
        .where(
            f"least(met_n0 + met_n1, unmet_n0 + unmet_n1) >= {max(min_leaf_rows, 1)}"
        )
        .where("double(met_n0) * unmet_n1 <> double(met_n1) * unmet_n0")
        .withColumns(branch_probs)
        .groupBy(*_LEAF_KEY)
        .agg(F.min(struct(half_impurity, *_SPLIT_KEY, *branch_probs)).alias("best"))
        .select(*_LEAF_KEY, "best.*")
        .collect()
    )


def _as_split(row: Row, encoding: Encoding) -> Split:
    if row.input < len(encoding.means):
        return Split(encoding.inputs.numeric[row.input], row.value, row.met, row.unmet)
    return Split(*encoding.terms[int(row.value)], row.met, row.unmet)


def _apply_splits(
    node: Split | float, node_id: int, splits: Mapping[int, Split]
) -> Split | float:
    """Replace each leaf whose node ID is in ``splits`` with the corresponding split."""
    if not isinstance(node, Split):
        return splits.get(node_id, node)
    met = _apply_splits(node.met, 2 * node_id, splits)
    unmet = _apply_splits(node.unmet, 2 * node_id + 1, splits)
    return replace(node, met=met, unmet=unmet)


def _build_tree_expression(
    node: Split | float, node_id: int, get_leaf_value: Callable[[int, float], float]
) -> Column:
    if not isinstance(node, Split):
        return lit(get_leaf_value(node_id, node))
    feature = col(node.feature)
    condition = (
        feature == node.operand
        if isinstance(node.operand, str)
        else feature <= node.operand
    )
    met_expr = _build_tree_expression(node.met, 2 * node_id, get_leaf_value)
    return when(condition, met_expr).otherwise(
        _build_tree_expression(node.unmet, 2 * node_id + 1, get_leaf_value)
    )
