"""Incremental ingestion with Structured Streaming, restartable from its checkpoint."""
