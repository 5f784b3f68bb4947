"""Forecast evaluation metrics, using the bookmaker as the baseline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.forecasts import (
    OUTCOMES,
    PRICES,
    Forecast,
    bookmaker_forecast,
    has_prices,
    has_result,
    most_likely_outcome,
    log_loss,
    mean_scores,
    explode_outcomes,
    stored_forecast,
)
from matchform.operators.bootstrap import mean_with_interval
from matchform.operators.splits import get_holdout_rows, get_training_rows

RELIABILITY_BINS = 10

# Floating-point tolerance for comparing losses and bin edges.
TOLERANCE = 1e-9


def filter_scorable(matches: DataFrame) -> DataFrame:
    """Return matches with a valid result and all three prices, as needed to score the bookmaker."""
    return matches.filter(has_result() & has_prices())


def count_results(matches: DataFrame) -> list[int]:
    """Return the match count for each outcome, in H, D, A order."""
    counts = (F.count_if(F.col("result") == outcome) for outcome in OUTCOMES)
    return list(matches.agg(*counts).first())


def bookmaker_scores(
    matches: DataFrame, group: Sequence[str], size: str = "n_test"
) -> DataFrame:
    """Compute the bookmaker's log-loss, Brier score and accuracy per group."""
    return (
        filter_scorable(matches)
        .groupBy(*group)
        .agg(F.count("*").alias(size), *mean_scores(bookmaker_forecast()))
    )


def compare_model_to_bookmaker(
    predictions: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Compute the `model_*` and `book_*` scores per group, on the same matches."""
    return (
        filter_scorable(predictions)
        .groupBy(*group)
        .agg(
            F.count("*").alias("n_test"),
            *mean_scores(stored_forecast(), "model_"),
            *mean_scores(bookmaker_forecast(), "book_"),
        )
    )


def compare_forecasters(
    matches: DataFrame, challengers: Mapping[str, Forecast]
) -> DataFrame:
    """Score the bookmaker and each challenger on the same matches, one row per forecaster."""
    return _scores_per_forecaster(matches, challengers).drop("log_loss_of")


def model_verdict(predictions: DataFrame) -> DataFrame:
    """Score `model` and `bookmaker`, and flag whether the bookmaker has the lower log-loss."""
    scores = _scores_per_forecaster(predictions, {"model": stored_forecast()})
    bookmaker_wins = F.col("log_loss_of.bookmaker") < F.col("log_loss_of.model")
    return scores.withColumn("bookmaker_wins", bookmaker_wins).drop("log_loss_of")


def naive_baselines(matches: DataFrame) -> DataFrame:
    """Compare the bookmaker with training class frequencies and a uniform baseline."""
    counts = count_results(get_training_rows(matches))
    n_train = sum(counts)
    baselines = {
        "frequency": [F.lit(count / max(n_train, 1)) for count in counts],
        "uniform": [F.lit(1 / len(OUTCOMES))] * len(OUTCOMES),
    }
    scores = _scores_per_forecaster(
        get_holdout_rows(matches).filter(F.lit(n_train > 0)), baselines
    )
    loss_diff = F.col("log_loss") - F.col("log_loss_of.bookmaker")
    return scores.withColumn("bookmaker_wins", loss_diff > TOLERANCE).drop(
        "log_loss_of"
    )


def reliability_curve(
    matches: DataFrame, forecast: Forecast, group: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean forecast and observed rate per outcome and equal-width probability bin."""
    forecasts = matches.select(*group, "result", explode_outcomes(p=forecast))
    raw_bin = F.floor(RELIABILITY_BINS * F.col("p") + TOLERANCE).cast("int")
    bin_no = F.least(raw_bin, F.lit(RELIABILITY_BINS - 1)).alias("bin_no")
    bins = forecasts.groupBy(*group, "outcome", bin_no).agg(
        F.count("*").alias("n_forecasts"),
        F.avg("p").alias("mean_p"),
        F.count_if(F.col("outcome") == F.col("result")).alias("n_happened"),
    )
    return bins.withColumn("observed_rate", F.col("n_happened") / F.col("n_forecasts"))


def leaderboard(forecasts: DataFrame, bins: DataFrame, baseline: str) -> DataFrame:
    """Compute scores, log-loss difference from `baseline` and calibration error per `forecaster`.

    `forecasts` must cover the same matches for each forecaster; `bins` is their `reliability_curve`
    output. Differences are paired by match, so shared outcome noise cancels out of the confidence
    interval.
    """
    group_cols = ["forecaster"]
    loss = log_loss(stored_forecast())
    baseline_loss = F.max(F.when(F.col("forecaster") == baseline, loss))
    loss_diffs = forecasts.withColumn(
        "gap", loss - baseline_loss.over(Window.partitionBy("match_id"))
    )
    stat_cols = ["mean_gap", "std_error", "gap_low", "gap_high"]
    intervals = mean_with_interval(
        loss_diffs, "match_id", "gap", group=group_cols
    ).toDF(*group_cols, "n_test", *stat_cols)

    weighted_error = F.col("n_forecasts") * F.abs(
        F.col("mean_p") - F.col("observed_rate")
    )
    calibration_error = (F.sum(weighted_error) / F.sum("n_forecasts")).alias(
        "calibration_error"
    )
    verdict = F.when(F.col("gap_high") < 0, "better").when(
        F.col("gap_low") > 0, "worse"
    )
    scores = forecasts.groupBy(*group_cols).agg(*mean_scores(stored_forecast()))
    return (
        intervals.join(scores, group_cols)
        .join(bins.groupBy(*group_cols).agg(calibration_error), group_cols)
        .withColumn("verdict", verdict.otherwise("unclear"))
        .select(
            *group_cols,
            "n_test",
            *scores.drop(*group_cols).columns,
            *stat_cols,
            "verdict",
            "calibration_error",
        )
    )


def favourite() -> Column:
    """Return the outcome with the lowest price."""
    return most_likely_outcome([-F.col(price) for price in PRICES])


def confusion_matrix(matches: DataFrame, prediction: Column) -> DataFrame:
    """Build the full 3x3 confusion matrix. On the diagonal, the shares are recall and precision."""
    cells = [
        F.struct(
            F.lit(actual).alias("result"),
            F.lit(predicted).alias("pick"),
            F.count_if(
                (F.col("result") == actual) & (F.col("pick") == predicted)
            ).alias("n_matches"),
        )
        for actual in OUTCOMES
        for predicted in OUTCOMES
    ]
    counts = matches.withColumn("pick", prediction).agg(F.array(*cells).alias("cells"))
    shares = {
        f"share_of_{axis}": F.try_divide(
            "n_matches", F.sum("n_matches").over(Window.partitionBy(axis))
        )
        for axis in ("result", "pick")
    }
    return counts.select(F.inline("cells")).withColumns(shares)


def _scores_per_forecaster(
    matches: DataFrame, challengers: Mapping[str, Forecast]
) -> DataFrame:
    """Score all forecasters in one pass. Each row includes every log-loss in `log_loss_of`."""
    forecasts = {"bookmaker": bookmaker_forecast(), **challengers}
    forecast_cols = (
        F.array(*forecast).alias(name) for name, forecast in forecasts.items()
    )
    score_exprs = (
        F.struct(
            F.lit(name).alias("forecaster"),
            F.count("*").alias("n_test"),
            *mean_scores([F.col(name)[index] for index in range(len(OUTCOMES))]),
        ).alias(name)
        for name in forecasts
    )
    wide_scores = (
        filter_scorable(matches).select("result", *forecast_cols).agg(*score_exprs)
    )
    losses = F.struct(*(F.col(name)["log_loss"].alias(name) for name in forecasts))
    long_scores = wide_scores.select(
        F.inline(F.array(*forecasts)), losses.alias("log_loss_of")
    )
    return long_scores.filter(F.col("n_test") > 0)
