"""Incremental forms of the ingest, run-log and price jobs (Structured Streaming).

Every stream reads its input folder with a declared schema, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` with writes that are idempotent
per micro-batch, so a restart after a stop at any point neither loses nor repeats rows.
"""
