"""Sketch-based approximate queries for very large tables."""
