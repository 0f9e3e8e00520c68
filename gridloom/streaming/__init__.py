"""Structured Streaming jobs that read Parquet files from a landing directory.

Readings can arrive weeks or years late and must never be dropped, so no watermark can safely expire
per-reading state. That state is therefore kept in the stored tables rather than in executor memory,
and each micro-batch rewrites only the affected partitions.
"""
