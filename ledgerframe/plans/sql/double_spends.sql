WITH mi AS (SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, unhex(previous_outpoint_hash) AS previous_outpoint_hash, CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_inputs) i WHERE rn = 1),
acc AS (SELECT DISTINCT unhex(transaction_id) AS transaction_id FROM transactions WHERE accepting_block_hash IS NOT NULL),
s AS (SELECT DISTINCT previous_outpoint_hash, previous_outpoint_index, transaction_id FROM mi
      WHERE previous_outpoint_hash IS NOT NULL AND previous_outpoint_index IS NOT NULL)
SELECT previous_outpoint_hash, previous_outpoint_index, count(*) AS spenders,
       count(*) FILTER (WHERE s.transaction_id IN (SELECT transaction_id FROM acc)) AS accepted_spenders
FROM s GROUP BY previous_outpoint_hash, previous_outpoint_index HAVING count(*) >= 2
