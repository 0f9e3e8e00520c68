"""Snapshot history: upserts, revisions and incremental features."""
