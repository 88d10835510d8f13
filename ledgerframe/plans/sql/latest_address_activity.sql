SELECT substr(address, 7) AS address, unhex(transaction_id) AS transaction_id, block_time,
       CAST(row_number() OVER (ORDER BY block_time DESC NULLS FIRST, substr(address, 7), unhex(transaction_id)) AS INTEGER) AS rank
FROM tx_id_address_mapping ORDER BY block_time DESC NULLS FIRST, substr(address, 7), unhex(transaction_id) LIMIT 100
