WITH vals AS (
  SELECT 'blocks' AS table_name, hash AS row_key, c AS column_name, CAST(NULL AS INTEGER) AS position, v AS value, t AS checked FROM blocks,
    LATERAL (VALUES ('hash', hash, hash), ('accepted_id_merkle_root', accepted_id_merkle_root, accepted_id_merkle_root),
                    ('selected_parent_hash', selected_parent_hash, selected_parent_hash), ('hash_merkle_root', hash_merkle_root, hash_merkle_root),
                    ('utxo_commitment', utxo_commitment, utxo_commitment),
                    ('pruning_point', pruning_point, CASE WHEN length(pruning_point) % 2 = 1 THEN '0' || pruning_point ELSE pruning_point END)) x(c, v, t)
  UNION ALL SELECT 'blocks', hash, c, CAST(i - 1 AS INTEGER), a[i], a[i] FROM blocks,
    LATERAL (VALUES ('merge_set_blues_hashes', merge_set_blues_hashes), ('merge_set_reds_hashes', merge_set_reds_hashes), ('parents', parents)) x(c, a),
    LATERAL (SELECT unnest(generate_series(1, coalesce(len(a), 0))) AS i) s
  UNION ALL SELECT 'transactions', transaction_id, c, NULL, v, v FROM transactions,
    LATERAL (VALUES ('transaction_id', transaction_id), ('hash', hash), ('accepting_block_hash', accepting_block_hash)) x(c, v)
  UNION ALL SELECT 'transactions', transaction_id, 'block_hash', CAST(i - 1 AS INTEGER), block_hash[i], block_hash[i] FROM transactions,
    LATERAL (SELECT unnest(generate_series(1, coalesce(len(block_hash), 0))) AS i) s
  UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), c, NULL, v, v FROM transactions_inputs,
    LATERAL (VALUES ('transaction_id', transaction_id), ('previous_outpoint_hash', previous_outpoint_hash), ('signature_script', signature_script)) x(c, v)
  UNION ALL SELECT 'transactions_outputs', CAST(id AS VARCHAR), c, NULL, v, v FROM transactions_outputs,
    LATERAL (VALUES ('transaction_id', transaction_id), ('script_public_key', script_public_key)) x(c, v)
  UNION ALL SELECT 'tx_id_address_mapping', CAST(id AS VARCHAR), 'transaction_id', NULL, transaction_id, transaction_id FROM tx_id_address_mapping
)
SELECT table_name, row_key, column_name, position, value FROM vals
WHERE value IS NOT NULL AND NOT regexp_full_match(checked, '[ \t\r\n]*([0-9a-fA-F]{2}[ \t\r\n]*)*')
