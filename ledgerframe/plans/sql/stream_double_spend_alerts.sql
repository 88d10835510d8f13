WITH mi AS (
  SELECT transaction_id, previous_outpoint_hash, previous_outpoint_index
  FROM (SELECT unhex(transaction_id) AS transaction_id, unhex(previous_outpoint_hash) AS previous_outpoint_hash,
               CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index,
               row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn
        FROM transactions_inputs) i WHERE rn = 1
)
SELECT previous_outpoint_hash, previous_outpoint_index, count(DISTINCT transaction_id) AS spenders
FROM mi WHERE previous_outpoint_hash IS NOT NULL AND previous_outpoint_index IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT transaction_id) >= 2
