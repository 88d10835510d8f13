WITH
bad_scalar AS (
  SELECT 'blocks' AS table_name, hash AS row_key, c AS column_name, v FROM blocks,
    LATERAL (VALUES ('hash', hash), ('accepted_id_merkle_root', accepted_id_merkle_root), ('selected_parent_hash', selected_parent_hash),
                    ('hash_merkle_root', hash_merkle_root), ('utxo_commitment', utxo_commitment),
                    ('pruning_point', CASE WHEN length(pruning_point) % 2 = 1 THEN '0' || pruning_point ELSE pruning_point END)) t(c, v)
  UNION ALL SELECT 'transactions', transaction_id, c, v FROM transactions,
    LATERAL (VALUES ('transaction_id', transaction_id), ('hash', hash), ('accepting_block_hash', accepting_block_hash)) t(c, v)
  UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), c, v FROM transactions_inputs,
    LATERAL (VALUES ('transaction_id', transaction_id), ('previous_outpoint_hash', previous_outpoint_hash), ('signature_script', signature_script)) t(c, v)
  UNION ALL SELECT 'transactions_outputs', CAST(id AS VARCHAR), c, v FROM transactions_outputs,
    LATERAL (VALUES ('transaction_id', transaction_id), ('script_public_key', script_public_key)) t(c, v)
  UNION ALL SELECT 'tx_id_address_mapping', CAST(id AS VARCHAR), 'transaction_id', transaction_id FROM tx_id_address_mapping
),
bad_array AS (
  SELECT 'blocks' AS table_name, hash AS row_key, c AS column_name, unnest(a) AS v FROM blocks,
    LATERAL (VALUES ('merge_set_blues_hashes', merge_set_blues_hashes), ('merge_set_reds_hashes', merge_set_reds_hashes), ('parents', parents)) t(c, a)
  UNION ALL SELECT 'transactions', transaction_id, 'block_hash', unnest(block_hash) FROM transactions
),
hex_findings AS (
  SELECT table_name, row_key, column_name, 'bad_hex' AS reason FROM (SELECT * FROM bad_scalar UNION ALL SELECT * FROM bad_array) x
  WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[ \t\r\n]*([0-9a-fA-F]{2}[ \t\r\n]*)*')
),
other AS (
  SELECT 'blocks' AS table_name, hash AS row_key, 'version' AS column_name, 'overflow' AS reason FROM blocks WHERE version NOT BETWEEN -32768 AND 32767
  UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), c, 'overflow' FROM transactions_inputs,
    LATERAL (VALUES ('index', index), ('previous_outpoint_index', previous_outpoint_index), ('sig_op_count', sig_op_count)) t(c, v)
    WHERE v NOT BETWEEN -32768 AND 32767
  UNION ALL SELECT 'transactions_outputs', CAST(id AS VARCHAR), 'index', 'overflow' FROM transactions_outputs WHERE index NOT BETWEEN -32768 AND 32767
  UNION ALL SELECT 'transactions', transaction_id, 'mass', 'bad_mass' FROM transactions
    WHERE mass IS NOT NULL AND (NOT regexp_full_match(mass, '\s*[+-]?[0-9]+\s*') OR TRY_CAST(trim(mass) AS INTEGER) IS NULL)
  UNION ALL SELECT 'transactions', transaction_id, 'subnetwork_id', 'null_subnetwork' FROM transactions WHERE subnetwork_id IS NULL
  UNION ALL SELECT 'transactions', transaction_id, 'block_hash', 'null_key' FROM transactions WHERE list_contains(list_transform(block_hash, lambda x: x IS NULL), true)
  UNION ALL SELECT 'transactions', transaction_id, 'transaction_id', 'null_key' FROM transactions WHERE transaction_id IS NULL
  UNION ALL SELECT 'blocks', hash, 'hash', 'null_key' FROM blocks WHERE hash IS NULL
  UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), 'transaction_id', 'null_key' FROM transactions_inputs WHERE transaction_id IS NULL
  UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), 'index', 'null_key' FROM transactions_inputs WHERE index IS NULL
  UNION ALL SELECT 'transactions_outputs', CAST(id AS VARCHAR), 'transaction_id', 'null_key' FROM transactions_outputs WHERE transaction_id IS NULL
  UNION ALL SELECT 'transactions_outputs', CAST(id AS VARCHAR), 'index', 'null_key' FROM transactions_outputs WHERE index IS NULL
  UNION ALL SELECT 'tx_id_address_mapping', CAST(id AS VARCHAR), 'transaction_id', 'null_key' FROM tx_id_address_mapping WHERE transaction_id IS NULL
  UNION ALL SELECT 'tx_id_address_mapping', CAST(id AS VARCHAR), 'address', 'null_key' FROM tx_id_address_mapping WHERE address IS NULL
  UNION ALL SELECT 'vars', key, 'key', 'null_key' FROM vars WHERE key IS NULL
  UNION ALL SELECT 'vars', key, 'key', 'stamped' FROM vars WHERE key = 'schema_version'
  UNION ALL SELECT 'vars', key, 'value', 'null_value' FROM vars WHERE value IS NULL
),
dec AS (
  SELECT 'blocks' AS table_name, hash AS row_key, 'hash' AS column_name,
         CASE WHEN regexp_full_match(hash, '[ \t\r\n]*([0-9a-fA-F]{2}[ \t\r\n]*)*') THEN lower(regexp_replace(hash, '[ \t\r\n]', '', 'g')) END AS k
  FROM blocks
  UNION ALL SELECT 'transactions', transaction_id, 'transaction_id',
         CASE WHEN regexp_full_match(transaction_id, '[ \t\r\n]*([0-9a-fA-F]{2}[ \t\r\n]*)*') THEN lower(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) END
  FROM transactions
  UNION ALL SELECT 'transactions', transaction_id, 'block_hash',
         CASE WHEN regexp_full_match(e, '[ \t\r\n]*([0-9a-fA-F]{2}[ \t\r\n]*)*') AND regexp_full_match(transaction_id, '[ \t\r\n]*([0-9a-fA-F]{2}[ \t\r\n]*)*')
              THEN lower(regexp_replace(e, '[ \t\r\n]', '', 'g')) || ',' || lower(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) END
  FROM (SELECT transaction_id, unnest(block_hash) AS e FROM transactions) x
  UNION ALL SELECT 'tx_id_address_mapping', CAST(id AS VARCHAR), 'address,transaction_id',
         CASE WHEN regexp_full_match(transaction_id, '[ \t\r\n]*([0-9a-fA-F]{2}[ \t\r\n]*)*') AND address IS NOT NULL
              THEN substr(address, 7) || ',' || lower(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) END
  FROM tx_id_address_mapping
  UNION ALL SELECT 'vars', key, 'key', key FROM vars
),
dups AS (
  SELECT d.table_name, d.row_key, d.column_name, 'duplicate_key' AS reason
  FROM dec d JOIN (SELECT table_name, column_name, k FROM dec WHERE k IS NOT NULL GROUP BY ALL HAVING count(*) > 1) r
    ON d.table_name = r.table_name AND d.column_name = r.column_name AND d.k = r.k
)
SELECT DISTINCT * FROM (SELECT * FROM hex_findings UNION ALL SELECT * FROM other UNION ALL SELECT * FROM dups) f
