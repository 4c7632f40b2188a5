"""Streaming jobs that incrementally update tables as Parquet feed files arrive in a directory.

Each job stores its checkpoint in ``_checkpoint`` inside its target table, so the two are copied and
deleted together. Jobs can be stopped and restarted at any time without losing or duplicating rows.
None of them uses a watermark, so late-arriving data is never dropped.
"""
