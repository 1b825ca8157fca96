"""Structured Streaming versions of ingest, latest values, daily rollup and episode ranges."""
