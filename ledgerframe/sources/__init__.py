"""Declared schemas, typed reads of the legacy export, and versioned table writes."""
