"""Streaming jobs that backfill from the exports."""
