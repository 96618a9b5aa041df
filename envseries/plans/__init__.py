"""Assembled jobs: the silver and gold models, the ingestion runs and their reports."""
