WITH mi AS (
  SELECT DISTINCT ON (unhex(transaction_id), index) unhex(transaction_id) AS transaction_id, unhex(previous_outpoint_hash) AS previous_hash, previous_outpoint_index AS previous_index
  FROM transactions_inputs ORDER BY unhex(transaction_id), index, id),
mo AS (
  SELECT DISTINCT ON (unhex(transaction_id), index) unhex(transaction_id) AS transaction_id, index, amount, substr(script_public_key_address, 7) AS address
  FROM transactions_outputs ORDER BY unhex(transaction_id), index, id),
acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
touched AS (
  SELECT address, transaction_id FROM mo
  UNION
  SELECT mo.address, mi.transaction_id FROM mi JOIN mo ON previous_hash = mo.transaction_id AND previous_index = mo.index)
SELECT address, unhex(t.transaction_id) AS transaction_id, t.block_time
FROM touched JOIN transactions t ON touched.transaction_id = unhex(t.transaction_id)
WHERE address IS NOT NULL
