"""Readers: stored tables, raw snapshots and the paged API source."""
