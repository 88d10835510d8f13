WITH k AS (
  SELECT 'vars' AS table_name, key AS k1, NULL AS k2 FROM (SELECT key FROM vars UNION ALL SELECT 'schema_version') v
  UNION ALL SELECT 'blocks', hex(unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g'))), NULL FROM blocks
  UNION ALL SELECT 'subnetworks', CAST(row_number() OVER () AS VARCHAR), NULL FROM (SELECT DISTINCT subnetwork_id FROM transactions) s
  UNION ALL SELECT 'blocks_transactions', hex(unhex(e)), hex(unhex(transaction_id)) FROM (SELECT transaction_id, unnest(block_hash) AS e FROM transactions) x
  UNION ALL SELECT 'transactions_acceptances', hex(unhex(transaction_id)), NULL FROM transactions WHERE accepting_block_hash IS NOT NULL
  UNION ALL SELECT 'transactions', hex(unhex(transaction_id)), NULL FROM transactions
  UNION ALL SELECT DISTINCT 'transactions_inputs', hex(unhex(transaction_id)), CAST(index AS VARCHAR) FROM transactions_inputs
  UNION ALL SELECT DISTINCT 'transactions_outputs', hex(unhex(transaction_id)), CAST(index AS VARCHAR) FROM transactions_outputs
  UNION ALL SELECT 'addresses_transactions', substr(address, 7), hex(unhex(transaction_id)) FROM tx_id_address_mapping
),
per AS (SELECT table_name, k1, k2, count(*) AS n FROM k GROUP BY ALL),
names AS (SELECT unnest(['vars', 'chain_blocks', 'blocks', 'subnetworks', 'blocks_transactions', 'transactions_acceptances',
                         'transactions', 'transactions_inputs', 'transactions_outputs', 'addresses_transactions']) AS table_name)
SELECT names.table_name,
       count(per.n) FILTER (WHERE per.n > 1 AND per.k1 IS NOT NULL AND (per.k2 IS NOT NULL OR per.table_name IN ('vars', 'blocks', 'subnetworks', 'transactions_acceptances', 'transactions'))) AS duplicate_keys,
       CAST(coalesce(sum(per.n) FILTER (WHERE per.k1 IS NULL OR (per.k2 IS NULL AND per.table_name NOT IN ('vars', 'blocks', 'subnetworks', 'transactions_acceptances', 'transactions'))), 0) AS BIGINT) AS null_keys
FROM names LEFT JOIN per ON names.table_name = per.table_name
GROUP BY names.table_name
