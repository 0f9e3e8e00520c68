"""Dashboard metrics, extracts and fuel mix reports."""
