WITH mi AS (SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, unhex(previous_outpoint_hash) AS previous_outpoint_hash, CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_inputs) i WHERE rn = 1), mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1), acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
spends AS (SELECT mi.previous_outpoint_hash AS transaction_id, mi.previous_outpoint_index AS index, min(acc.block_time) AS spent_ms
           FROM mi JOIN acc ON mi.transaction_id = acc.transaction_id
           WHERE mi.previous_outpoint_hash IS NOT NULL AND mi.previous_outpoint_index IS NOT NULL
           GROUP BY 1, 2)
SELECT mo.transaction_id, mo.index, acc.block_time AS created_ms, spends.spent_ms, spends.spent_ms - acc.block_time AS lifetime_ms
FROM mo JOIN acc ON mo.transaction_id = acc.transaction_id
JOIN spends ON spends.transaction_id = mo.transaction_id AND spends.index = mo.index
