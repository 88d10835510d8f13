"""Structured Streaming versions of the migration and of running ledger aggregates."""
