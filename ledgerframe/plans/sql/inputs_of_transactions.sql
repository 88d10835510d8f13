WITH mi AS (
  SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index, signature_script, sig_op_count
  FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index,
               unhex(previous_outpoint_hash) AS previous_outpoint_hash,
               CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index,
               unhex(signature_script) AS signature_script, CAST(sig_op_count AS SMALLINT) AS sig_op_count,
               row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn
        FROM transactions_inputs) i WHERE rn = 1
)
SELECT * FROM mi WHERE transaction_id IN (SELECT unhex(transaction_id) FROM transactions)
