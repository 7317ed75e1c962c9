"""Structured Streaming jobs built from the operators.

runner      foreachBatch + checkpoint, run to the end of what is available
landing     land topics of a log, drain a queue's backlog
upserts     keep a keyed table current from a JSON topic
fanout      compressed loan messages to an archive and flat tables
tracking    consumers keeping positions in a ledger or as text
drain       bounded batches with a per-partition row cap
"""
