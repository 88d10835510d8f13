SELECT 'subnetworks' AS table_name, count(DISTINCT subnetwork_id) AS row_count FROM transactions
UNION ALL SELECT 'blocks_transactions', count(*) FROM (SELECT unnest(block_hash) FROM transactions) x
UNION ALL SELECT 'transactions_acceptances', count(*) FROM transactions WHERE accepting_block_hash IS NOT NULL
UNION ALL SELECT 'transactions', count(*) FROM transactions
