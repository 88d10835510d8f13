WITH o AS (
  SELECT unhex(transaction_id) AS t, CAST(index AS SMALLINT) AS i, amount, substr(script_public_key_address, 7) AS address
  FROM transactions_outputs QUALIFY row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) = 1
),
i AS (
  SELECT unhex(transaction_id) AS t, CAST(index AS SMALLINT) AS i, unhex(previous_outpoint_hash) AS ph, CAST(previous_outpoint_index AS SMALLINT) AS pi
  FROM transactions_inputs QUALIFY row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) = 1
),
spent AS (
  SELECT i.t, list({'index': i.i, 'hash': i.ph, 'previous': i.pi, 'amount': o.amount, 'address': o.address} ORDER BY i.i) AS inputs
  FROM i LEFT JOIN o ON i.ph = o.t AND i.pi = o.i GROUP BY i.t
),
paid AS (SELECT t, list({'index': i, 'amount': amount, 'address': address} ORDER BY i) AS outputs FROM o GROUP BY t),
held AS (
  SELECT t, list(b ORDER BY b) AS blocks
  FROM (SELECT unhex(transaction_id) AS t, unhex(unnest(block_hash)) AS b FROM transactions) GROUP BY t
)
SELECT unhex(x.transaction_id), x.block_time, CAST(trim(x.mass) AS INTEGER), x.subnetwork_id, coalesce(held.blocks, []),
       unhex(x.accepting_block_hash), b.blue_score, coalesce(spent.inputs, []), coalesce(paid.outputs, [])
FROM transactions x
LEFT JOIN blocks b ON unhex(x.accepting_block_hash) = unhex(b.hash)
LEFT JOIN held ON held.t = unhex(x.transaction_id)
LEFT JOIN spent ON spent.t = unhex(x.transaction_id)
LEFT JOIN paid ON paid.t = unhex(x.transaction_id)
