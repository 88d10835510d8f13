WITH mi AS (SELECT transaction_id, index, previous_outpoint_hash, previous_outpoint_index FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, unhex(previous_outpoint_hash) AS previous_outpoint_hash, CAST(previous_outpoint_index AS SMALLINT) AS previous_outpoint_index, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_inputs) i WHERE rn = 1), mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1),
r AS (SELECT mi.transaction_id, mo.amount FROM mi LEFT JOIN mo ON mi.previous_outpoint_hash = mo.transaction_id AND mi.previous_outpoint_index = mo.index),
ins AS (SELECT transaction_id, CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN NULL ELSE sum(amount) END AS input_total FROM r GROUP BY transaction_id),
outs AS (SELECT transaction_id, CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN NULL ELSE sum(amount) END AS output_total FROM mo GROUP BY transaction_id)
SELECT ins.transaction_id, CAST(ins.input_total AS BIGINT) AS input_total,
       CAST(CASE WHEN outs.transaction_id IS NULL THEN 0 ELSE outs.output_total END AS BIGINT) AS output_total,
       CAST(ins.input_total - CASE WHEN outs.transaction_id IS NULL THEN 0 ELSE outs.output_total END AS BIGINT) AS fee
FROM ins LEFT JOIN outs ON ins.transaction_id = outs.transaction_id
