"""Table and stream readers."""

from tidewater.sources.streams import kafka_log, stream_log, stream_table
from tidewater.sources.tables import LOG_COLUMNS, read_catalog_table, read_log, read_table, table_path

__all__ = [
    "LOG_COLUMNS",
    "kafka_log",
    "read_catalog_table",
    "read_log",
    "read_table",
    "stream_log",
    "stream_table",
    "table_path",
]
