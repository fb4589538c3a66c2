"""Whole jobs: the daily run, backfill, catch-up, staged loads, ingest and
compaction, and ready-to-run ``(spark, tables_dir)`` entry points in ``jobs``."""
