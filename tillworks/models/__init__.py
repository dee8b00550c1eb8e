"""Scoring and forecasting models. To avoid leakage, each model uses only data from before its prediction time."""
