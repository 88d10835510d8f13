SELECT unhex(transaction_id) AS transaction_id, substr(address, 7) AS address, block_time
FROM tx_id_address_mapping
WHERE unhex(transaction_id) IN (SELECT unhex(transaction_id) FROM transactions)
