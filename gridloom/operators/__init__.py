"""Composable ``DataFrame -> DataFrame`` transformations that process many series at once."""
