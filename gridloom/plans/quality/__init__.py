"""Validation, gap detection, imputation and outlier detection."""
