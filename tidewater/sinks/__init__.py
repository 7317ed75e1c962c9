"""Replay-safe writers."""

from tidewater.sinks.batches import append, append_catalog_batch, path_exists, read_or_empty, write_partitions

__all__ = ["append", "append_catalog_batch", "path_exists", "read_or_empty", "write_partitions"]
