WITH b AS (SELECT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) AS hash,
                  (epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000 AS ms FROM blocks)
SELECT unhex(t.transaction_id) AS transaction_id, t.block_time, b.ms AS accepted_ms, b.ms - t.block_time AS delay_ms
FROM transactions t LEFT JOIN b ON unhex(t.accepting_block_hash) = b.hash
WHERE t.accepting_block_hash IS NOT NULL
