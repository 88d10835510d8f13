SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index, signature_script, sig_op_count
FROM (
  SELECT unhex(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) AS transaction_id,
         CAST(index AS SMALLINT) AS index,
         unhex(regexp_replace(previous_outpoint_hash, '[ \t\r\n]', '', 'g')) AS previous_outpoint_hash,
         CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index,
         unhex(regexp_replace(signature_script, '[ \t\r\n]', '', 'g')) AS signature_script,
         CAST(sig_op_count AS SMALLINT) AS sig_op_count,
         row_number() OVER (PARTITION BY unhex(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')), index ORDER BY id) AS rn
  FROM transactions_inputs
) x
WHERE rn = 1
