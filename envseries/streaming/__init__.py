"""Structured Streaming versions of the ingestion and rollup jobs.

Each job reads a landing folder as a file stream, processes micro-batches,
and keeps its progress in a checkpoint folder, so it can stop and restart
anywhere and reach the same final table as the batch job.
"""
