SELECT transaction_id, mass FROM transactions
WHERE mass IS NOT NULL AND (NOT regexp_full_match(mass, '\s*[+-]?[0-9]+\s*') OR TRY_CAST(trim(mass) AS INTEGER) IS NULL)
