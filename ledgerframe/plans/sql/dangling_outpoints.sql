WITH mi AS (SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, unhex(previous_outpoint_hash) AS previous_outpoint_hash, CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_inputs) i WHERE rn = 1), mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1)
SELECT mi.transaction_id, mi.index, mi.previous_outpoint_hash, mi.previous_outpoint_index
FROM mi WHERE NOT EXISTS (SELECT 1 FROM mo WHERE mo.transaction_id = mi.previous_outpoint_hash AND mo.index = mi.previous_outpoint_index)
