"""Probability calibration on matches that follow the model's training period."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.forecasts import (
    MIN_PROBABILITY,
    OUTCOMES,
    PROBABILITIES,
    explode_outcomes,
    stored_forecast,
)
from matchform.models.boosting import BoostedModel
from matchform.models.grouped import class_probabilities, fit_pooled
from matchform.models.logistic import OutcomeModel, filter_complete_matches
from matchform.operators import splits
from matchform.operators.evaluation import count_results
from matchform.session import run_concurrently
from matchform.sources.scratch import materialize


@dataclass(frozen=True)
class RawForecasts:
    """Uncalibrated forecasts (`match_id`, `outcome`, `raw_p`, `happened`), three rows per match."""

    calibration: DataFrame
    test: DataFrame


def raw_forecasts(matches: DataFrame, features: Sequence[str]) -> RawForecasts:
    """Fit on training matches before the last fold's block; predict that block and the test set.

    The forecasts are empty unless the training and calibration periods each contain all three
    outcomes and at least one non-constant feature.
    """
    blocks = splits.with_time_blocks(splits.get_training_rows(matches))
    train = materialize(
        filter_complete_matches(blocks, features).select(
            "match_id",
            "result",
            *features,
            (F.col("block") == splits.NUM_FOLDS).alias("is_late")
        )
    )
    inputs = F.struct(*features)
    has_variation = (F.count_distinct("result") == len(OUTCOMES)) & (
        F.min(inputs) < F.max(inputs)
    )
    period_checks = train.groupBy("is_late").agg(has_variation.alias("is_varied"))
    can_fit = period_checks.filter("is_varied").count() == 2
    model = OutcomeModel.fit(train.filter(~F.col("is_late") & F.lit(can_fit)), features)
    calibration = train.filter("is_late")
    test = splits.get_holdout_rows(matches)
    return RawForecasts(
        _unpivot_outcomes(model.predict(calibration)),
        _unpivot_outcomes(model.predict(test)),
    )


def calibrated_boosting(matches: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return boosted forecasts as `raw_p`, `platt_p` and `isotonic_p`, three rows per match.

    The model is trained on matches before the last fold's block and calibrated on that block.
    `match_role` is `validate` for the calibration rows and `test` for the holdout. The result is
    empty unless the training and calibration periods each contain all three outcomes.
    """
    blocks = splits.with_time_blocks(splits.get_training_rows(matches))
    is_calibration = F.col("block") == splits.NUM_FOLDS
    calibration = (
        blocks.filter(is_calibration)
        .drop("block")
        .withColumn("split", F.lit("validate"))
    )
    model = BoostedModel.fit(
        blocks.filter(~is_calibration & F.lit(all(count_results(calibration)))),
        features,
    )
    out_of_sample = calibration.unionByName(
        splits.get_holdout_rows(matches)
    ).withColumnRenamed("split", "match_role")
    raw = materialize(
        _unpivot_outcomes(model.predict(out_of_sample), "result", "match_role")
    )

    forecasts = RawForecasts(raw.filter(F.col("match_role") == "validate"), raw)
    join_keys = ["match_id", "outcome"]
    calibrated_p = F.col("calibrated_p")
    jobs = (partial(method, forecasts) for method in (platt_scaling, isotonic_scaling))
    platt, isotonic = run_concurrently(matches.sparkSession, *jobs)
    return platt.select(
        *join_keys, "result", "match_role", "raw_p", calibrated_p.alias("platt_p")
    ).join(isotonic.select(*join_keys, calibrated_p.alias("isotonic_p")), join_keys)


def platt_scaling(forecasts: RawForecasts) -> DataFrame:
    """Apply Platt scaling to the test forecasts, adding `mapped_p` and normalized `calibrated_p`.

    A logistic regression on the log-odds is fitted to Platt's smoothed targets. A row with target
    t becomes a positive example with weight t and a negative example with weight 1 - t.
    """
    p = F.least(F.greatest("raw_p", F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY))
    log_odds = F.array(F.log(p / (1 - p))).alias("features")

    is_positive = F.col("happened")
    counts = forecasts.calibration.groupBy("outcome").agg(
        F.count_if(is_positive).alias("hits"), F.count_if(~is_positive).alias("misses")
    )
    n_positive = F.col("hits")
    n_negative = F.col("misses")
    target = F.when(is_positive, (n_positive + 1) / (n_positive + 2)).otherwise(
        1 / (n_negative + 2)
    )
    examples = forecasts.calibration.join(materialize(counts), "outcome").select(
        "outcome",
        log_odds,
        F.posexplode(F.array(1 - target, target)).alias("label", "weight"),
    )

    calibrators = fit_pooled(examples, ["outcome"], penalty=0.0, n_classes=2)
    joined = forecasts.test.select("*", log_odds).join(calibrators, "outcome")
    mapped_p = class_probabilities(n_classes=2)[1].alias("mapped_p")
    return _normalize_probabilities(joined.select(*forecasts.test.columns, mapped_p))


def isotonic_scaling(forecasts: RawForecasts) -> DataFrame:
    """Apply isotonic calibration to the test forecasts, adding `mapped_p` and `calibrated_p`."""
    if forecasts.calibration.isEmpty():
        return _identity_calibration(forecasts).limit(0)

    def calibrate_outcome(outcome: str) -> DataFrame:
        is_outcome = F.col("outcome") == outcome
        points = (
            forecasts.calibration.filter(is_outcome)
            .groupBy("raw_p")
            .agg(
                F.avg(F.col("happened").cast("double")).alias("label"),
                F.count("*").alias("n"),
            )
        )
        estimator = IsotonicRegression(
            featuresCol="raw_p", weightCol="n", predictionCol="mapped_p"
        )
        return estimator.fit(points).transform(forecasts.test.filter(is_outcome))

    spark = forecasts.test.sparkSession
    outcome_dfs = run_concurrently(
        spark, *(partial(calibrate_outcome, outcome) for outcome in OUTCOMES)
    )
    return _normalize_probabilities(reduce(DataFrame.unionByName, outcome_dfs))


def calibrated_holdout(matches: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one forecast per test match and `method` (`raw`, `platt` or `isotonic`)."""
    forecasts = raw_forecasts(matches, features)
    methods = {
        "raw": _identity_calibration,
        "platt": platt_scaling,
        "isotonic": isotonic_scaling,
    }

    def calibrate(method: str) -> DataFrame:
        return methods[method](forecasts).withColumn("method", F.lit(method))

    calibrated_dfs = run_concurrently(
        matches.sparkSession, *(partial(calibrate, method) for method in methods)
    )
    pivoted = (
        reduce(DataFrame.unionByName, calibrated_dfs)
        .groupBy("match_id", "method")
        .pivot("outcome", list(OUTCOMES))
        .max("calibrated_p")
        .toDF("match_id", "method", *PROBABILITIES)
    )
    return splits.get_holdout_rows(matches).join(pivoted, "match_id")


def _unpivot_outcomes(predictions: DataFrame, *passthrough_cols: str) -> DataFrame:
    unpivoted = predictions.select("*", explode_outcomes(raw_p=stored_forecast()))
    is_positive = (F.col("outcome") == F.col("result")).alias("happened")
    return unpivoted.select(
        "match_id", "outcome", *passthrough_cols, "raw_p", is_positive
    )


def _identity_calibration(forecasts: RawForecasts) -> DataFrame:
    return forecasts.test.withColumns(
        dict.fromkeys(("mapped_p", "calibrated_p"), F.col("raw_p"))
    )


def _normalize_probabilities(df: DataFrame) -> DataFrame:
    """Add `calibrated_p`: `mapped_p` normalized to sum to 1 per match, or uniform if all are 0."""
    normalized_p = F.try_divide(
        "mapped_p", F.sum("mapped_p").over(Window.partitionBy("match_id"))
    )
    return df.withColumn(
        "calibrated_p", F.coalesce(normalized_p, F.lit(1 / len(OUTCOMES)))
    )
