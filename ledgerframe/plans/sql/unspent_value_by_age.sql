WITH mi AS (
  SELECT DISTINCT ON (unhex(transaction_id), index) unhex(transaction_id) AS transaction_id, unhex(previous_outpoint_hash) AS previous_hash, previous_outpoint_index AS previous_index
  FROM transactions_inputs ORDER BY unhex(transaction_id), index, id),
mo AS (
  SELECT DISTINCT ON (unhex(transaction_id), index) unhex(transaction_id) AS transaction_id, index, amount, substr(script_public_key_address, 7) AS address
  FROM transactions_outputs ORDER BY unhex(transaction_id), index, id),
acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
days AS (SELECT DISTINCT CAST(epoch_ms(block_time) AS DATE) AS day FROM acc WHERE block_time IS NOT NULL),
spends AS (SELECT previous_hash, previous_index, min(block_time) AS spent_ms FROM mi JOIN acc USING (transaction_id) GROUP BY ALL),
coins AS (
  SELECT CAST(epoch_ms(acc.block_time) AS DATE) AS created_day, CAST(epoch_ms(spent_ms) AS DATE) AS spent_day, amount
  FROM mo JOIN acc USING (transaction_id) LEFT JOIN spends ON previous_hash = mo.transaction_id AND previous_index = mo.index
  WHERE acc.block_time IS NOT NULL AND (previous_hash IS NULL OR spent_ms IS NOT NULL))
SELECT day, created_day, count(*) AS unspent_outputs, CAST(coalesce(sum(amount), 0) AS BIGINT) AS unspent_value
FROM days JOIN coins ON created_day <= day AND (spent_day IS NULL OR spent_day > day)
GROUP BY ALL
