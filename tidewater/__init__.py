"""tidewater: market-data and message-stream jobs on Spark DataFrames.

The package computes Bollinger bands per price series, keeps keyed tables
current from JSON message logs, resumes and replays logs by offset, and unpacks
compressed loan-application messages into an archive and flat tables.

Layout:
    functions   column expressions (payload text, strict JSON, position text)
    operators   DataFrame -> DataFrame building blocks
    sources     table and stream readers
    sinks       replay-safe writers
    streaming   Structured Streaming jobs built from the operators
    plans       ready-made jobs over a folder of input tables
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
