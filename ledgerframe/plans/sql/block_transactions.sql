SELECT unhex(e) AS block_hash, unhex(transaction_id) AS transaction_id
FROM (SELECT transaction_id, unnest(block_hash) AS e FROM transactions) x
WHERE unhex(e) IN (SELECT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) FROM blocks)
