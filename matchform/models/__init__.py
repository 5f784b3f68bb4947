"""Models that turn match features into forecasts of home win, draw and away win."""
