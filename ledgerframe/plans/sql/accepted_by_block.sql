SELECT unhex(accepting_block_hash) AS block_hash, unhex(transaction_id) AS transaction_id
FROM transactions
WHERE accepting_block_hash IS NOT NULL
  AND unhex(accepting_block_hash) IN (SELECT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) FROM blocks)
