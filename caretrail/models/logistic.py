"""Logistic regression with an L2 penalty.

The model minimises the weighted log loss, summed over rows, plus ``penalty`` times half the
sum of squared coefficients; the intercept is not penalised.

One-hot encoding drops no reference level, so only the penalty makes the optimum unique, and
conditioning worsens as the data grow. MLlib's L-BFGS then needs many passes and stops before rare
category values converge. Newton's method converges in a few passes at any size. The Hessian is
sparse, with entries only for co-occurring terms, and all folds are updated in the same pass.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

from caretrail.functions.columns import map_lookup
from caretrail.models.encoding import (
    COPIES_COLUMN,
    FOLD_COLUMN,
    Encoding,
    FeatureSpec,
    Term,
)
from caretrail.models.training_set import NO_FOLD, TrainingSet
from caretrail.sources.staging import releases_staged

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Convergence is quadratic: after a step this small, the remaining error is about its square.
STEP_TOLERANCE = 1e-3

# Log odds assigned to the only class of a single-class training set, where the optimum is infinite.
SATURATION_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one coefficient per encoded term."""

    encoding: Encoding
    intercept: float
    coefficients: list[float]

    @property
    def by_term(self) -> dict[Term, float]:
        return dict(zip(self.encoding.terms, self.coefficients, strict=True))

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to the log odds. Unseen category values add 0."""
        weights, encoding = self.by_term, self.encoding
        numeric_contributions = {
            x: encoding.standardised(x) * weights[Term(x)] for x in encoding.means
        }
        return numeric_contributions | {
            column: map_lookup(
                {value: weights[Term(column, value)] for value in values}, column, 0.0
            )
            for column, values in encoding.values.items()
        }

    def log_odds(self) -> Column:
        """Return the log odds, which are null if any numeric feature is null."""
        return sum(self.contributions().values(), lit(self.intercept))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of the positive class to a batch or streaming DataFrame."""
        return df.withColumn("probability", 1 / (1 + exp(-self.log_odds())))

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, model_dict: dict) -> "LogisticModel":
        return cls(
            Encoding(**model_dict["encoding"]),
            model_dict["intercept"],
            model_dict["coefficients"],
        )


@releases_staged
def fit_logistic(
    df: DataFrame,
    feature_spec: FeatureSpec,
    balanced: bool = True,
    penalty: float = 1.0,
) -> LogisticModel:
    """Fit the encoding and a single model on all rows of a staged DataFrame."""
    return fit_logistics(
        TrainingSet.of(df, feature_spec), [NO_FOLD], balanced, penalty
    )[NO_FOLD]


def fit_logistics(
    training_set: TrainingSet,
    folds: Sequence[int],
    balanced: bool = True,
    penalty: float = 1.0,
) -> dict[int, LogisticModel]:
    """Fit one model per held-out fold, sharing a single pass over the data per Newton step.

    With ``balanced``, both classes have equal total weight; otherwise, predicted probabilities
    match the observed base rate.
    """
    optimizers = [
        _NewtonOptimizer(training_set, fold, balanced, penalty) for fold in folds
    ]
    for _ in range(MAX_ITERATIONS):
        if not (unconverged := [opt for opt in optimizers if not opt.is_done]):
            return {opt.fold: opt.model() for opt in optimizers}
        entry_ids, *sums = _compute_derivatives(training_set, unconverged)
        for opt, fold_sums in zip(unconverged, sums, strict=True):
            opt.advance(entry_ids, fold_sums)
    raise RuntimeError(
        f"The logistic model did not converge in {MAX_ITERATIONS} passes"
    )


class _NewtonOptimizer:
    """Newton's method for one model. Parameter vectors hold the intercept, then the coefficients."""

    def __init__(
        self, training_set: TrainingSet, fold: int, balanced: bool, penalty: float
    ):
        self.fold = fold
        self.encoding = training_set.encodings[fold]
        self.class_weights = np.array(
            self.encoding.class_weights if balanced else [1.0, 1.0]
        )
        term_to_index = {
            term: index
            for index, term in enumerate(training_set.encoding.terms, start=1)
        }
        self._places = np.array([0, *map(term_to_index.get, self.encoding.terms)])
        self._width = 1 + len(term_to_index)
        self._ridge = np.where(self._places > 0, penalty, 0.0)
        self._point, self._step = np.zeros((2, len(self._places)))
        self._lowest = np.inf
        self.is_done = not all(self.encoding.class_sizes)
        if self.is_done:
            negatives, positives = self.encoding.class_sizes
            logger.warning(
                "Constant model: %d negative and %d positive rows", negatives, positives
            )
            self._point[0] = SATURATION_LOG_ODDS * (bool(positives) - bool(negatives))

    def trial(self) -> np.ndarray:
        """Return the next parameters to evaluate, indexed by the full training set's terms."""
        return np.bincount(self._places, self._point + self._step, self._width)

    def advance(self, entry_ids: np.ndarray, sums: np.ndarray) -> None:
        """Accept the trial point and compute the next step, or halve the step if the objective rose."""
        entry_ids = entry_ids[sums != 0]
        sums = sums[sums != 0]
        trial_params = self._point + self._step
        objective = sums[entry_ids < 0].sum() + self._ridge @ trial_params**2 / 2
        if objective > self._lowest and not np.isclose(
            objective, self._lowest, rtol=1e-10
        ):
            self._step /= 2
            return
        row, column = np.divmod(entry_ids, self._width)
        local_index = np.searchsorted(self._places, np.arange(self._width))
        gradient = np.bincount(
            local_index[column[row == 0]], sums[row == 0], len(trial_params)
        )
        hessian_upper = (
            local_index[row[row > 0] - 1],
            local_index[column[row > 0]],
            sums[row > 0],
        )
        step = _solve_conjugate_gradient(
            *hessian_upper, self._ridge, -(gradient + self._ridge * trial_params)
        )
        self._point, self._lowest = trial_params, objective
        self._step = (
            _centre_coefficients(self.encoding, trial_params + step) - trial_params
        )
        self.is_done = np.abs(self._step).max() < STEP_TOLERANCE

    def model(self) -> LogisticModel:
        intercept, *coefficients = (self._point + self._step).tolist()
        return LogisticModel(self.encoding, intercept, coefficients)


def _compute_derivatives(
    training_set: TrainingSet, optimizers: Sequence[_NewtonOptimizer]
) -> list[np.ndarray]:
    """Return entry IDs, then each model's loss, gradient and Hessian summed over its training rows.

    Entry -1 is the log loss, entry ``j`` is the gradient for parameter ``j``, and entry
    ``(1 + i) * n_params + j`` is the Hessian element for ``i <= j``. Each batch is pre-aggregated
    by combination of category values, so the size of the collected result depends only on the terms.
    """
    n_params = 1 + len(training_set.encoding.terms)
    n_numeric = len(training_set.encoding.means)
    states = [
        (
            opt.fold,
            opt.trial(),
            opt.class_weights,
            opt.encoding.means,
            opt.encoding.deviations,
        )
        for opt in optimizers
    ]
    sum_cols = [f"fit{i}" for i in range(len(optimizers))]

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        fold, label, copies, *features = (column.to_numpy() for column in batch.columns)
        numeric_features = features[:n_numeric]
        hot_positions = features[n_numeric:]
        term_indices = np.array(
            [
                *(np.full(len(batch), index) for index in range(n_numeric)),
                *hot_positions,
            ]
        )
        group_ids = np.zeros(len(batch), np.int64)
        for positions in hot_positions:
            group_ids = np.unique(
                group_ids * n_params + positions, return_inverse=True
            )[1]
        param_indices = np.zeros((1 + len(term_indices), group_ids.max() + 1), np.int64)
        param_indices[1:, group_ids] = 1 + term_indices
        # An active one-hot indicator is always 1, so it reuses the intercept's sums.
        sum_indices = np.where(
            np.arange(len(param_indices)) <= n_numeric, np.arange(len(param_indices)), 0
        )
        triu_rows, triu_cols = np.triu_indices(len(param_indices))
        hessian_ids = (1 + param_indices[triu_rows]) * n_params + param_indices[
            triu_cols
        ]
        entry_ids = pa.array(
            np.r_[-1, param_indices.ravel(), hessian_ids.ravel()]
        ).dictionary_encode()

        sums = []
        for held_out_fold, params, class_weights, means, stddevs in states:
            standardised = [
                (feature - means[name]) / stddevs[name]
                for feature, name in zip(numeric_features, means)
            ]
            z = np.array([np.ones(len(batch)), *standardised])
            log_odds = (
                params[: len(z)] @ z
                + params[param_indices[len(z) :]].sum(axis=0)[group_ids]
            )
            weight = copies * class_weights[label] * (fold != held_out_fold)
            softplus = np.logaddexp(0, log_odds)
            p = np.exp(log_odds - softplus)
            gradients = np.array(
                [np.bincount(group_ids, weight * (p - label) * a) for a in z]
            )
            hessian_weight = weight * p * (1 - p)
            hessians = np.array(
                [[np.bincount(group_ids, hessian_weight * a * b) for b in z] for a in z]
            )
            loss = (weight * (softplus - label * log_odds)).sum()
            derivatives = np.concatenate(
                [
                    gradients[sum_indices],
                    hessians[sum_indices[triu_rows], sum_indices[triu_cols]],
                ]
            )
            sums.append(
                np.bincount(entry_ids.indices.to_numpy(), np.append(loss, derivatives))
            )
        return pa.record_batch(
            [entry_ids.dictionary, *sums], names=["entry", *sum_cols]
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(aggregate_batch, filter(len, batches))

    feature_exprs = [f"double({name})" for name in training_set.encoding.means]
    feature_exprs += [
        f"hot_positions[{block}]" for block in range(len(training_set.encoding.values))
    ]
    design_df = training_set.rows.selectExpr(
        FOLD_COLUMN, training_set.encoding.label, COPIES_COLUMN, *feature_exprs
    )
    output_schema = ", ".join(["entry long", *(f"{name} double" for name in sum_cols)])
    partial_sums_df = design_df.mapInArrow(aggregate_batches, output_schema)
    return [
        column.to_numpy()
        for column in partial_sums_df.groupBy("entry").sum(*sum_cols).toArrow().columns
    ]


def _solve_conjugate_gradient(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``(A + diag(ridge)) x = rhs`` by Jacobi-preconditioned conjugate gradients.

    ``rows``, ``columns`` and ``values`` hold the upper triangle of symmetric ``A`` in COO format.
    """
    size, is_off_diagonal = len(rhs), rows != columns
    diagonal = ridge + np.bincount(
        rows[~is_off_diagonal], values[~is_off_diagonal], size
    )
    rows = rows[is_off_diagonal]
    columns = columns[is_off_diagonal]
    values = values[is_off_diagonal]
    solution = np.zeros(size)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * size):
        if error <= 1e-24 * initial_error:
            break
        matvec = diagonal * direction + np.bincount(
            rows, values * direction[columns], size
        )
        matvec += np.bincount(columns, values * direction[rows], size)
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _centre_coefficients(encoding: Encoding, params: np.ndarray) -> np.ndarray:
    """Centre each categorical feature's coefficients by moving their mean into the intercept.

    They have zero mean at the optimum. Centring leaves training probabilities unchanged and never
    increases the penalty.
    """
    params = params.copy()
    start = 1 + len(encoding.means)
    for values in encoding.values.values():
        block = params[start : start + len(values)]
        params[0] += block.mean()
        block -= block.mean()
        start += len(values)
    return params
