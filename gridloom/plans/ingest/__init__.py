"""Ingestion of JSON pages and CSV objects into the storage zones."""
