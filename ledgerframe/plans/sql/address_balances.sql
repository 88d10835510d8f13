WITH mi AS (SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, unhex(previous_outpoint_hash) AS previous_outpoint_hash, CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_inputs) i WHERE rn = 1), mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1), acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
spent AS (SELECT DISTINCT previous_outpoint_hash AS transaction_id, previous_outpoint_index AS index
          FROM mi WHERE transaction_id IN (SELECT transaction_id FROM acc)),
utxo AS (SELECT mo.* FROM mo WHERE mo.transaction_id IN (SELECT transaction_id FROM acc)
         AND NOT EXISTS (SELECT 1 FROM spent s WHERE s.transaction_id = mo.transaction_id AND s.index = mo.index))
SELECT address, CAST(coalesce(sum(amount), 0) AS BIGINT) AS balance, count(*) AS utxo_count
FROM utxo WHERE address IS NOT NULL GROUP BY address
