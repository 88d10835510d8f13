"""Jobs built from the operators: migration, audits, lookups and ledger analytics."""
