SELECT 'vars' AS table_name, count(*) + 1 AS row_count FROM vars
UNION ALL SELECT 'chain_blocks', 0
UNION ALL SELECT 'blocks', count(*) FROM blocks
UNION ALL SELECT 'subnetworks', count(DISTINCT subnetwork_id) FROM transactions
UNION ALL SELECT 'blocks_transactions', count(*) FROM (SELECT unnest(block_hash) FROM transactions) x
UNION ALL SELECT 'transactions_acceptances', count(*) FROM transactions WHERE accepting_block_hash IS NOT NULL
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'transactions_inputs', count(*) FROM (SELECT DISTINCT unhex(transaction_id), index FROM transactions_inputs) x
UNION ALL SELECT 'transactions_outputs', count(*) FROM (SELECT DISTINCT unhex(transaction_id), index FROM transactions_outputs) x
UNION ALL SELECT 'addresses_transactions', count(*) FROM tx_id_address_mapping
UNION ALL SELECT 'addresses_known', 0
