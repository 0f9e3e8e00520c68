"""Forecasting models, baselines and diagnostics for multiple time series."""
