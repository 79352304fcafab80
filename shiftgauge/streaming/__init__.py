"""Streaming queries that keep warehouse tables up to date.

Corrections can arrive weeks late and must still be applied, so no watermark could safely evict
state. The streams therefore keep their state in date-partitioned tables instead of Spark's state
store: each micro-batch reads only the affected dates and writes only the changed rows.

Spark replays the last micro-batch after a restart. Every write here is idempotent, which gives
exactly-once results.
"""
