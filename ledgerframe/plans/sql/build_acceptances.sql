SELECT unhex(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) AS transaction_id,
       unhex(regexp_replace(accepting_block_hash, '[ \t\r\n]', '', 'g')) AS block_hash
FROM transactions
WHERE accepting_block_hash IS NOT NULL
