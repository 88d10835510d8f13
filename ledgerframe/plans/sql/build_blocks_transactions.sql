SELECT unhex(regexp_replace(e, '[ \t\r\n]', '', 'g')) AS block_hash,
       unhex(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) AS transaction_id
FROM (SELECT transaction_id, unnest(block_hash) AS e FROM transactions) x
