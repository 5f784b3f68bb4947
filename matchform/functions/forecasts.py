"""Build three-way forecasts from prices or model scores and evaluate them against results.

A forecast is three probability columns in the order home win, draw, away win.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.functions.generators import explode_rows

OUTCOMES = ("H", "D", "A")
PRICES = ("b365h", "b365d", "b365a")
PROBABILITIES = ("p_home", "p_draw", "p_away")
EFFECTS = ("home_effect", "draw_effect", "away_effect")

# Lower bound that keeps log loss finite when the actual outcome was given zero probability.
MIN_PROBABILITY = 1e-15

Forecast = Sequence[Column]


def has_result() -> Column:
    """Return whether `result` is exactly H, D or A. Never null."""
    return F.coalesce(F.col("result").isin(*OUTCOMES), F.lit(False))


def has_prices() -> Column:
    """Return whether all three prices are positive. Never null."""
    home, draw, away = (F.col(price) > 0 for price in PRICES)
    return F.coalesce(home & draw & away, F.lit(False))


def value_for_result(values: Sequence[Column | float]) -> Column:
    """Select the home, draw or away value according to the row's `result`."""
    result = F.col("result")
    home, draw, away = values
    return (
        F.when(result == "H", home).when(result == "D", draw).when(result == "A", away)
    )


def result_label() -> Column:
    """Encode `result` as a class label: H is 0, D is 1 and A is 2."""
    return value_for_result((0, 1, 2))


def explode_outcomes(**columns: Sequence[Column]) -> Column:
    """Unpivot the named (home, draw, away) triples into three rows keyed by `outcome`."""
    return explode_rows(
        {"outcome": F.lit(outcome)}
        | {name: values[index] for name, values in columns.items()}
        for index, outcome in enumerate(OUTCOMES)
    )


def overround() -> Column:
    """Return the sum of the inverse prices, which is 1 plus the bookmaker's margin."""
    home, draw, away = _inverse_prices()
    return home + draw + away


def bookmaker_forecast() -> Forecast:
    """Return implied probabilities with the margin removed; null unless all prices are positive."""
    return normalize_weights(_inverse_prices())


def stored_forecast() -> Forecast:
    """Return the forecast stored in the columns `p_home`, `p_draw` and `p_away`."""
    return [F.col(name) for name in PROBABILITIES]


def forecast_columns(forecast: Forecast) -> dict[str, Column]:
    """Map the standard probability column names to the forecast, for use with `withColumns`."""
    return dict(zip(PROBABILITIES, forecast))


def normalize_weights(weights: Sequence[Column]) -> Forecast:
    """Scale the weights to sum to 1; null if they sum to 0."""
    total = sum(weights[1:], weights[0])
    return [F.try_divide(weight, total) for weight in weights]


def softmax(scores: Sequence[Column]) -> Forecast:
    """Compute the softmax, subtracting the maximum score to avoid overflow."""
    max_score = F.greatest(*scores)
    return normalize_weights([F.exp(score - max_score) for score in scores])


def most_likely_outcome(forecast: Forecast) -> Column:
    """Return the outcome with the highest value, breaking ties in the order H, D, A."""
    home, draw, away = forecast
    return (
        F.when((home >= draw) & (home >= away), "H")
        .when(draw >= away, "D")
        .when(away > draw, "A")
    )


def log_loss(forecast: Forecast) -> Column:
    """Return the negative natural log of the probability assigned to the actual result."""
    p_actual = value_for_result(forecast)
    return -F.log(
        F.when(p_actual < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(p_actual)
    )


def brier(forecast: Forecast) -> Column:
    """Return the Brier score (0 to 2): the sum of squared errors over the three outcomes."""
    home, draw, away = (
        (probability - (F.col("result") == outcome).cast("double")) ** 2
        for outcome, probability in zip(OUTCOMES, forecast)
    )
    return home + draw + away


def mean_scores(forecast: Forecast, prefix: str = "") -> list[Column]:
    """Return aggregate expressions for a forecast's mean `log_loss`, `brier` and `accuracy`."""
    is_correct = (most_likely_outcome(forecast) == F.col("result")).cast("double")
    return [
        F.avg(log_loss(forecast)).alias(f"{prefix}log_loss"),
        F.avg(brier(forecast)).alias(f"{prefix}brier"),
        F.avg(is_correct).alias(f"{prefix}accuracy"),
    ]


def _inverse_prices() -> list[Column]:
    return [F.when(F.col(price) > 0, 1 / F.col(price)) for price in PRICES]
