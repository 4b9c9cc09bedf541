"""Whole runs: clean, load, hourly refresh and backfill."""
