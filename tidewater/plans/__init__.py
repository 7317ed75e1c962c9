"""Ready-made jobs over a folder of input tables, one function per job.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write (band tables, keyed tables, archives, ledgers) write under the shared
checkpoint root and return what they wrote.

bands     Bollinger bands and their parts over ``stock_prices``
keyed     JSON records of ``acct_kv`` / ``acct_typed``: parsing, validation, upserts
offsets   offset ranges, saved positions, ledger checks, resume and replay, lag
loans     compressed loan documents: decode, route, flatten, infer
streams   Structured Streaming jobs run to the end of their input
"""
