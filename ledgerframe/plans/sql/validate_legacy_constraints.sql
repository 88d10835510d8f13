WITH pk AS (
  SELECT 'vars' AS table_name, key AS k, count(*) AS n FROM vars GROUP BY key
  UNION ALL SELECT 'blocks', hash, count(*) FROM blocks GROUP BY hash
  UNION ALL SELECT 'transactions', transaction_id, count(*) FROM transactions GROUP BY transaction_id
  UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), count(*) FROM transactions_inputs GROUP BY id
  UNION ALL SELECT 'transactions_outputs', CAST(id AS VARCHAR), count(*) FROM transactions_outputs GROUP BY id
  UNION ALL SELECT 'tx_id_address_mapping', CAST(id AS VARCHAR), count(*) FROM tx_id_address_mapping GROUP BY id
)
SELECT table_name, 'primary_key' AS constraint_name,
       CASE table_name WHEN 'vars' THEN 'key' WHEN 'blocks' THEN 'hash' WHEN 'transactions' THEN 'transaction_id' ELSE 'id' END AS column_names,
       k AS key_text, n AS rows
FROM pk WHERE n > 1 OR k IS NULL
UNION ALL
SELECT 'tx_id_address_mapping', 'unique', 'transaction_id,address', transaction_id || ',' || address, count(*)
FROM tx_id_address_mapping WHERE transaction_id IS NOT NULL AND address IS NOT NULL
GROUP BY transaction_id, address HAVING count(*) > 1
UNION ALL
SELECT * FROM (
  SELECT 'vars' AS t, 'not_null' AS c, 'value' AS col, CAST(NULL AS VARCHAR) AS k, count(*) FILTER (WHERE value IS NULL) AS n FROM vars
  UNION ALL SELECT 'tx_id_address_mapping', 'not_null', 'transaction_id', NULL, count(*) FILTER (WHERE transaction_id IS NULL) FROM tx_id_address_mapping
  UNION ALL SELECT 'tx_id_address_mapping', 'not_null', 'address', NULL, count(*) FILTER (WHERE address IS NULL) FROM tx_id_address_mapping
  UNION ALL SELECT 'tx_id_address_mapping', 'not_null', 'block_time', NULL, count(*) FILTER (WHERE block_time IS NULL) FROM tx_id_address_mapping
) nn WHERE n > 0
UNION ALL
SELECT 'tx_id_address_mapping', 'max_length', 'transaction_id', transaction_id, count(*) FROM tx_id_address_mapping WHERE length(transaction_id) > 64 GROUP BY transaction_id
UNION ALL
SELECT 'tx_id_address_mapping', 'max_length', 'address', address, count(*) FROM tx_id_address_mapping WHERE length(address) > 70 GROUP BY address
