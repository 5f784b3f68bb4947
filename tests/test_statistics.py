"""Tests for error bounds of approximate and resampled statistics, and for collinearity measures."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from matchform.queries import features, players
from tests.support import by_hand
from tests.support.compare import assert_same_rows, get_reference_frame
from tests.support.feeds import make_df


def test_approximate_quantile_rank_error_is_within_one_percent(spark, sample):
    values_by_season = (
        get_reference_frame("match_features", sample).groupby("season").xg_diff_5
    )
    actual = features.approx_feature_quantiles(spark, sample).collect()
    assert len(actual) == len(values_by_season)
    for row in actual:
        values = values_by_season.get_group(row.season).dropna()
        exact_stats = (len(values), values.min(), values.max())
        assert (row.n_values, row.min_value, row.max_value) == pytest.approx(
            exact_stats
        )
        for percentile in (5, 25, 50, 75, 95):
            empirical_cdf = (values <= row[f"q{percentile:02}"]).mean()
            assert empirical_cdf == pytest.approx(percentile / 100, abs=0.01)


def test_approximate_coverage_is_within_five_percent(spark, sample):
    appearances_pdf = pd.read_parquet(Path(sample) / "appearances.parquet")
    actual = players.approx_player_coverage(spark, sample).collect()
    assert len(actual) == appearances_pdf.league.nunique() + 1
    for row in actual:
        group_pdf = (
            appearances_pdf
            if row.is_total
            else appearances_pdf[appearances_pdf.league == row.league]
        )
        assert row.n_rows == len(group_pdf)
        assert row.approx_players == pytest.approx(
            group_pdf.player_id.nunique(), rel=0.05
        )
        assert row.approx_games == pytest.approx(group_pdf.game_id.nunique(), rel=0.05)


def test_variance_inflation_factors_match_explicit_regressions(spark, messy):
    feature_names = ["xg_diff_5", *by_hand.EDGE_COLUMNS]
    train_pdf = get_reference_frame("lineup_features", messy).query(
        "is_complete and split == 'train'"
    )[feature_names]
    expected = []
    for name in feature_names:
        predictors = train_pdf.drop(columns=name).assign(intercept=1.0)
        residuals = (
            train_pdf[name]
            - predictors @ np.linalg.lstsq(predictors, train_pdf[name])[0]
        )
        unexplained_ratio = float(residuals.var() / train_pdf[name].var())
        expected.append(
            {
                "feature": name,
                "n_rows": len(train_pdf),
                "r_squared": 1 - unexplained_ratio,
                "inflation": 1 / unexplained_ratio,
            }
        )
    assert_same_rows(players.feature_inflation(spark, messy), expected)


@pytest.fixture(scope="module")
def degenerate(spark):
    """`twice` is collinear with `x`, `flat` is constant, and `label` is constant per result."""
    schema = "result string, x double, twice double, flat double, label double"
    rows = [
        ("HDA"[n % 3], n * 7 % 11, n * 7 % 11 * 2e6, 0.1, n % 3 / 10) for n in range(30)
    ]
    return make_df(spark, schema, rows)
