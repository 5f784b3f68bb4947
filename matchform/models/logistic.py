"""Three-class logistic regression with an L2 penalty, fitted by MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.errors import ConvergenceError
from matchform.functions.forecasts import (
    OUTCOMES,
    value_for_result,
    forecast_columns,
    has_result,
    result_label,
    softmax,
)
from matchform.operators.evaluation import count_results
from matchform.sources.folders import CommitLog

# L2 strength. The objective is sum(loss) + penalty / 2 * sum(coefficient ** 2).
DEFAULT_PENALTY = 1.0

MAX_ITERATIONS = 1000
TOLERANCE = 1e-10

ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 4


@dataclass(frozen=True)
class OutcomeModel:
    """Multinomial logistic model with an intercept and a coefficient vector per outcome.

    `fitted` is None if an outcome was missing from the training data. Such a model has no finite
    optimum and makes no predictions. `scaling` holds a (mean, multiplier) pair per feature, and is
    empty if the features are not standardized.
    """

    features: tuple[str, ...]
    fitted: LogisticRegressionModel | None
    class_weights: tuple[float, ...]
    scaling: tuple[tuple[float, float], ...] = ()

    @classmethod
    def fit(
        cls,
        matches: DataFrame,
        features: Sequence[str],
        penalty: float = DEFAULT_PENALTY,
        balanced: bool = False,
        standardize: bool = False,
    ) -> "OutcomeModel":
        """Fit on the complete matches. `balanced` gives each class the same total weight.
        `standardize` centers each feature and, unless constant, scales it to unit variance.
        """
        train = filter_complete_matches(matches, features)
        counts = count_results(train)
        weights = (1.0,) * len(OUTCOMES)
        if not all(counts):
            return cls(tuple(features), None, weights)
        if balanced:
            weights = tuple(sum(counts) / (len(counts) * count) for count in counts)
        scaling = _compute_scaling_stats(train, features) if standardize else ()
        model = cls(tuple(features), None, weights, scaling)
        examples = train.select(
            result_label().alias("label"),
            value_for_result(weights).alias("weight"),
            array_to_vector(F.array(*model._inputs())).alias("features"),
        )
        return replace(model, fitted=fit_softmax(examples, penalty, sum(counts)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutcomeModel":
        """Load the latest model version from `path`."""
        log = CommitLog(spark, path)
        metadata = log.require_latest()
        fitted = metadata["model"] and LogisticRegressionModel.load(
            log.path(metadata["model"])
        )
        scaling = tuple(map(tuple, metadata.get("scaling", ())))
        return cls(
            tuple(metadata["features"]),
            fitted,
            tuple(metadata["class_weights"]),
            scaling,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the next version at `path`."""
        log = CommitLog(spark, path)
        model_dir = log.fresh_name() if self.fitted else None
        if self.fitted:
            self.fitted.save(log.path(model_dir))
        metadata = {
            "model": model_dir,
            "features": self.features,
            "class_weights": self.class_weights,
        }
        log.commit(metadata | {"scaling": self.scaling}, follows=log.latest())

    def with_forecast(self, matches: DataFrame) -> DataFrame:
        """Add `p_home`, `p_draw` and `p_away`, which are null where there is no forecast."""
        if self.fitted is None:
            return matches.withColumns(
                forecast_columns([F.lit(None).cast("double")] * 3)
            )
        coef_matrix = self.fitted.coefficientMatrix.toArray().tolist()
        logits = [
            self._score(intercept, coefficients)
            for intercept, coefficients in zip(
                self.fitted.interceptVector.toArray().tolist(), coef_matrix
            )
        ]
        return matches.withColumns(forecast_columns(softmax(logits)))

    def predict(self, matches: DataFrame) -> DataFrame:
        """Return the complete matches with their forecasts, or no rows if the model is unfitted."""
        forecasts = self.with_forecast(filter_complete_matches(matches, self.features))
        return forecasts if self.fitted else forecasts.limit(0)

    def _score(self, intercept: float, coefficients: Sequence[float]) -> Column:
        return sum(
            (coef * x for coef, x in zip(coefficients, self._inputs())),
            F.lit(intercept),
        )

    def _inputs(self) -> list[Column]:
        raw_cols = [F.col(feature) for feature in self.features]
        return [
            (x - mean) * factor for x, (mean, factor) in zip(raw_cols, self.scaling)
        ] or raw_cols


def filter_complete_matches(matches: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the matches with a valid result and no missing features."""
    return matches.filter(has_result()).dropna(subset=list(features))


def num_training_partitions(
    n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION
) -> int:
    """Return the training partition count. Each partition adds aggregation cost per iteration."""
    return max(MIN_PARTITIONS, math.ceil(n_rows / rows_per_partition))


def fit_softmax(
    examples: DataFrame, penalty: float, total_weight: float
) -> LogisticRegressionModel:
    """Fit a multinomial logistic regression with an L2 penalty on the summed loss.

    MLlib regularizes the mean loss, so `penalty` is divided by `total_weight`. MLlib also returns
    silently at the iteration limit, so this function raises `ConvergenceError` in that case.
    """
    model = LogisticRegression(
        family="multinomial",
        regParam=penalty / total_weight,
        standardization=False,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError("A logistic model", MAX_ITERATIONS)
    return model


def _compute_scaling_stats(
    train: DataFrame, features: Sequence[str]
) -> tuple[tuple[float, float], ...]:
    def compute_scale_factor(feature: str) -> Column:
        inverse_stddev = F.try_divide(F.lit(1), F.stddev_pop(feature))
        return F.zeroifnull(F.when(F.min(feature) < F.max(feature), inverse_stddev))

    stat_exprs = (
        F.array(F.avg(feature), compute_scale_factor(feature)) for feature in features
    )
    return tuple(map(tuple, train.agg(*stat_exprs).first()))
