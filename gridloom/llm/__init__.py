"""Operators that turn a raw text corpus into training data for language models.

This package depends on the library's general helpers, but no other part of the library imports it.
"""
