WITH mi AS (
  SELECT transaction_id, previous_outpoint_hash, previous_outpoint_index FROM (
    SELECT unhex(transaction_id) AS transaction_id, unhex(previous_outpoint_hash) AS previous_outpoint_hash,
           CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index,
           row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn
    FROM transactions_inputs) i WHERE rn = 1
),
mo AS (
  SELECT transaction_id, index, amount, address FROM (
    SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address,
           row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn
    FROM transactions_outputs) o WHERE rn = 1
),
acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
outs AS (
  SELECT mo.transaction_id, mo.index, mo.address, mo.amount, date_add(DATE '1970-01-01', CAST(floor(acc.block_time / 86400000) AS INTEGER)) AS day
  FROM mo JOIN acc ON mo.transaction_id = acc.transaction_id WHERE mo.address IS NOT NULL
),
spends AS (
  SELECT mi.previous_outpoint_hash AS transaction_id, mi.previous_outpoint_index AS index, min(acc.block_time) AS spent_ms
  FROM mi JOIN acc ON mi.transaction_id = acc.transaction_id
  WHERE mi.previous_outpoint_hash IS NOT NULL AND mi.previous_outpoint_index IS NOT NULL GROUP BY 1, 2
),
events AS (
  SELECT address, day, amount AS r, 0 AS s FROM outs
  UNION ALL
  SELECT outs.address, date_add(DATE '1970-01-01', CAST(floor(spends.spent_ms / 86400000) AS INTEGER)), 0, outs.amount
  FROM outs JOIN spends ON outs.transaction_id = spends.transaction_id AND outs.index = spends.index
),
daily AS (SELECT address, day, CAST(coalesce(sum(r), 0) AS BIGINT) AS received, CAST(coalesce(sum(s), 0) AS BIGINT) AS spent FROM events GROUP BY address, day)
SELECT address, day, received, spent,
       CAST(sum(received - spent) OVER (PARTITION BY address ORDER BY day ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM daily
