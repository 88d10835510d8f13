SELECT 'vars' AS table_name, count(*) AS row_count FROM vars
UNION ALL SELECT 'blocks', count(*) FROM blocks
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'transactions_inputs', count(*) FROM transactions_inputs
UNION ALL SELECT 'transactions_outputs', count(*) FROM transactions_outputs
UNION ALL SELECT 'tx_id_address_mapping', count(*) FROM tx_id_address_mapping
