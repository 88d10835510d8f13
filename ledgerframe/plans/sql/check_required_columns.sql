SELECT 'vars' AS table_name, 'value' AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count FROM vars
UNION ALL SELECT 'tx_id_address_mapping', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM tx_id_address_mapping
UNION ALL SELECT 'tx_id_address_mapping', 'address', count(*) FILTER (WHERE address IS NULL) FROM tx_id_address_mapping
UNION ALL SELECT 'tx_id_address_mapping', 'block_time', count(*) FILTER (WHERE block_time IS NULL) FROM tx_id_address_mapping
UNION ALL SELECT 'transactions', 'subnetwork_id', count(*) FILTER (WHERE subnetwork_id IS NULL) FROM transactions
