"""Forecasting, model evaluation and diagnostics."""
