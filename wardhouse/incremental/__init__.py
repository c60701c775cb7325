"""Incremental processing: per-job watermarks and persisted source state keep nightly cost proportional to changes."""
