"""Forecasting, prediction and clustering models trained on historical trips."""
