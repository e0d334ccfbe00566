"""Stored marts and reports: declaration, slice replacement, backfills and restatements."""
