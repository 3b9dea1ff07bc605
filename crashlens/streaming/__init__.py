"""Incremental (Structured Streaming) versions of the running crash totals."""
