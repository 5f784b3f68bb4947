"""Single-machine reference implementations that follow the model definitions directly."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

OUTCOMES = ["H", "D", "A"]
PRICE_COLUMNS = ["b365h", "b365d", "b365a"]
PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]
EDGE_COLUMNS = [
    "xg_edge",
    "passes_edge",
    "pressures_edge",
    "defence_edge",
    "depth_edge",
]


def filter_complete_matches(
    matches: pd.DataFrame, features: Sequence[str] = ("xg_diff_5",)
) -> pd.DataFrame:
    return matches[matches.result.isin(OUTCOMES)].dropna(subset=list(features))


def filter_valid_prices(matches: pd.DataFrame) -> pd.DataFrame:
    return matches[(matches[PRICE_COLUMNS] > 0).all(axis=1)]


def one_hot_outcomes(matches: pd.DataFrame) -> np.ndarray:
    return (matches.result.to_numpy()[:, None] == np.array(OUTCOMES)).astype(float)


def compute_implied_probabilities(matches: pd.DataFrame) -> np.ndarray:
    return normalize_rows(1 / matches[PRICE_COLUMNS].to_numpy())


def normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def compute_log_losses(matches: pd.DataFrame, forecast: np.ndarray) -> np.ndarray:
    return -np.log(
        np.maximum((forecast * one_hot_outcomes(matches)).sum(axis=1), 1e-15)
    )


def scores(
    matches: pd.DataFrame, forecast: np.ndarray, prefix: str = ""
) -> dict[str, float]:
    y_true = one_hot_outcomes(matches)
    return {
        f"{prefix}log_loss": float(compute_log_losses(matches, forecast).mean()),
        f"{prefix}brier": float(((forecast - y_true) ** 2).sum(axis=1).mean()),
        f"{prefix}accuracy": float(
            (forecast.argmax(axis=1) == y_true.argmax(axis=1)).mean()
        ),
    }


def fit_softmax(x: np.ndarray, targets: np.ndarray, penalty: float, weights=None):
    """Fit softmax regression with Böhning's fixed Hessian bound; return a probability predictor."""
    weights = np.ones(len(x)) if weights is None else np.asarray(weights)
    design = np.column_stack([np.ones(len(x)), x])
    penalties = np.r_[0, np.full(x.shape[1], penalty)]
    inverse_bound = np.linalg.inv(
        (design.T * weights) @ design / 2 + np.diag(penalties)
    )
    coefficients = np.zeros((design.shape[1], targets.shape[1]))

    def predict(features: np.ndarray) -> np.ndarray:
        return normalize_rows(np.exp(coefficients[0] + features @ coefficients[1:]))

    for _ in range(100_000):
        gradient = (design.T * weights) @ (predict(x) - targets) + penalties[
            :, None
        ] * coefficients
        coefficients -= inverse_bound @ gradient
        if np.abs(gradient).max() < 1e-9:
            return predict
    raise AssertionError("did not converge")


def fit_and_predict(
    train: pd.DataFrame,
    test: pd.DataFrame,
    features: Sequence[str] = ("xg_diff_5",),
    penalty: float = 1.0,
    weights=None,
    standardize: bool = False,
) -> np.ndarray:
    x_train, x_test = (df[list(features)].to_numpy(float) for df in (train, test))
    if standardize:
        mean = x_train.mean(axis=0)
        std = x_train.std(axis=0)
        x_train = (x_train - mean) / std
        x_test = (x_test - mean) / std
    return fit_softmax(x_train, one_hot_outcomes(train), penalty, weights)(x_test)


def with_forecast(matches: pd.DataFrame, probabilities: np.ndarray) -> pd.DataFrame:
    return matches.assign(**dict(zip(PROBABILITY_COLUMNS, probabilities.T)))


def assign_time_blocks(matches: pd.DataFrame) -> pd.Series:
    n_earlier = pd.to_datetime(matches.match_date).rank(method="min").astype(int) - 1
    return 6 * n_earlier // len(matches)


def calibrate_isotonic(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    """Apply isotonic regression, where fit[i] = max over a <= i of min over b >= i of mean(a..b)."""
    points = np.unique(x)
    means = np.array(
        [
            [y[(x >= a) & (x <= b)].mean() if a <= b else np.nan for b in points]
            for a in points
        ]
    )
    fitted = [means[: i + 1, i:].min(axis=1).max() for i in range(len(points))]
    return np.interp(x_test, points, fitted)


def compute_elo_ratings(matches: pd.DataFrame) -> pd.DataFrame:
    ratings, rows = defaultdict(lambda: 1500.0), []
    valid_matches = filter_complete_matches(matches, ()).query("home_team != away_team")
    for match_date, games in valid_matches.groupby("match_date"):
        prior_ratings = ratings.copy()
        for game in games.itertuples():
            home_elo = prior_ratings[game.home_team]
            away_elo = prior_ratings[game.away_team]
            expected = 1 / (1 + 10 ** ((away_elo - home_elo) / 400))
            delta = 20 * ({"H": 1, "D": 0.5, "A": 0}[game.result] - expected)
            ratings[game.home_team] += delta
            ratings[game.away_team] -= delta
            rows.append((game.match_id, match_date, home_elo, away_elo, expected))
    columns = ["match_id", "match_date", "home_elo", "away_elo", "home_expected"]
    return pd.DataFrame(rows, columns=columns)


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.split == "train"], df[df.split == "test"]


def build_valid_folds(df: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    df, _ = split_train_test(df)
    block = assign_time_blocks(df)
    folds = [(df[block < fold], df[block == fold]) for fold in range(1, 6)]
    return [
        (train, test)
        for train, test in folds
        if len(test) and train.result.nunique() == 3
    ]


def calibrate_platt(
    p_train: np.ndarray, y_train: np.ndarray, p_test: np.ndarray
) -> np.ndarray:
    n_positive = y_train.sum()
    n_negative = (1 - y_train).sum()
    target = np.where(
        y_train, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    x_train, x_test = (np.log(p / (1 - p))[:, None] for p in (p_train, p_test))
    return fit_softmax(x_train, np.column_stack([target, 1 - target]), 0)(x_test)[:, 0]
