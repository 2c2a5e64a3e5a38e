"""Structured Streaming jobs that incrementally update stored tables.

These jobs must not use watermarks: gaps are backfilled with months-old invoices, and late events must still be
processed. Their state therefore never expires. Where late data can retract an earlier result, the state is kept in
the store's Parquet tables and committed atomically with the results. The decision feed is append-only, and
keeps its state in Spark's state store.
"""
