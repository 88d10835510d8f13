SELECT unhex(transaction_id) AS transaction_id, unhex(e) AS block_hash
FROM (SELECT transaction_id, unnest(block_hash) AS e FROM transactions) x
