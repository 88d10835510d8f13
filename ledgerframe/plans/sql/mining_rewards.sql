WITH mi AS (
  SELECT DISTINCT ON (unhex(transaction_id), index) unhex(transaction_id) AS transaction_id, unhex(previous_outpoint_hash) AS previous_hash, previous_outpoint_index AS previous_index
  FROM transactions_inputs ORDER BY unhex(transaction_id), index, id),
mo AS (
  SELECT DISTINCT ON (unhex(transaction_id), index) unhex(transaction_id) AS transaction_id, index, amount, substr(script_public_key_address, 7) AS address
  FROM transactions_outputs ORDER BY unhex(transaction_id), index, id),
acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
rewards AS (
  SELECT address, count(DISTINCT transaction_id) AS reward_transactions, CAST(coalesce(sum(amount), 0) AS BIGINT) AS reward
  FROM mo
  WHERE address IS NOT NULL AND transaction_id IN (SELECT transaction_id FROM acc) AND transaction_id NOT IN (SELECT transaction_id FROM mi)
  GROUP BY address)
SELECT address, reward_transactions, reward, reward / nullif(CAST((SELECT sum(reward) FROM rewards) AS DOUBLE), 0) AS reward_share
FROM rewards
