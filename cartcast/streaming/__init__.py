"""Keeping counts and features current while the log arrives.

Structured Streaming queries read the log as it lands, count actions with
stateful aggregations (state lives in the query's checkpoint), and publish
changed rows through ``foreachBatch`` sinks keyed by the micro-batch id, so a
restarted query neither loses nor double-counts rows.
"""
