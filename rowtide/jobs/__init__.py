"""Batch jobs over stored tables: scheduled loads and their concurrency guards, backfills and repairs."""
