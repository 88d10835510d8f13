SELECT unhex(transaction_id) AS transaction_id, block_time,
       CAST(row_number() OVER (ORDER BY block_time DESC NULLS FIRST, unhex(transaction_id)) AS INTEGER) AS rank
FROM transactions ORDER BY block_time DESC NULLS FIRST, unhex(transaction_id) LIMIT 100
