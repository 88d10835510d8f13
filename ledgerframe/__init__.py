"""ledgerframe: migrate, validate and query block-DAG ledger tables with Spark.

The library turns a text-heavy legacy ledger schema (hex strings, arrays of
hashes, repeated rows) into a compact, normalized version-1 schema, checks the
constraints the target declares before anything is published, and answers the
lookups and analytics a ledger team runs over those tables.

Packages:

* ``functions`` -- column expressions (hex, integer and time conversions).
* ``sources``   -- declared schemas, typed legacy reads, versioned table writes.
* ``operators`` -- reusable table operators (dedup, unnest, dictionary, checks,
  graph algorithms).
* ``plans``     -- the migration jobs, audits, lookups and ledger analytics.
* ``streaming`` -- the same migrations and aggregates as Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
