"""Parquet sources and sinks, including loading shards whose types disagree."""
