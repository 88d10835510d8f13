"""Reusable table operators: reshaping, deduplication, constraint checks, graphs."""
