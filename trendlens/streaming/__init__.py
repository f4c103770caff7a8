"""Structured Streaming jobs over landed responses and the history tables.

Every job runs with a checkpoint, so a restart resumes from the last committed
micro-batch and a replayed micro-batch writes exactly what it wrote before:
results go to tables through ``foreachBatch`` with writes that are idempotent
per batch (dynamic partition overwrite of the batch's own partitions, or keyed
upserts). No row is dropped as late: state that must see late rows is kept
without a watermark.
"""
