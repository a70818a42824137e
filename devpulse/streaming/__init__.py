"""Incremental maintenance: upserts, file-stream jobs and partition-scoped rebuilds."""
