WITH mi AS (SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, unhex(previous_outpoint_hash) AS previous_outpoint_hash, CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_inputs) i WHERE rn = 1), mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1), acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
senders AS (SELECT DISTINCT mi.transaction_id, mo.address AS from_address
            FROM mi JOIN mo ON mi.previous_outpoint_hash = mo.transaction_id AND mi.previous_outpoint_index = mo.index
            WHERE mo.address IS NOT NULL AND mi.transaction_id IN (SELECT transaction_id FROM acc)),
receivers AS (SELECT DISTINCT transaction_id, address AS to_address FROM mo
              WHERE address IS NOT NULL AND transaction_id IN (SELECT transaction_id FROM acc))
SELECT from_address, to_address, count(*) AS tx_count
FROM senders JOIN receivers USING (transaction_id)
WHERE from_address <> to_address
GROUP BY from_address, to_address
