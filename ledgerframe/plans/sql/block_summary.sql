WITH mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1),
bridge AS (SELECT unhex(e) AS block_hash, unhex(transaction_id) AS transaction_id FROM (SELECT transaction_id, unnest(block_hash) AS e FROM transactions) x),
tx AS (SELECT unhex(transaction_id) AS transaction_id, CAST(trim(mass) AS INTEGER) AS mass FROM transactions),
val AS (SELECT transaction_id, sum(amount) AS v FROM mo GROUP BY transaction_id),
per AS (SELECT bridge.block_hash, count(*) AS n, sum(tx.mass) AS m, sum(val.v) AS v
        FROM bridge LEFT JOIN tx ON bridge.transaction_id = tx.transaction_id LEFT JOIN val ON bridge.transaction_id = val.transaction_id
        GROUP BY bridge.block_hash)
SELECT unhex(regexp_replace(b.hash, '[ \t\r\n]', '', 'g')) AS hash, CAST(coalesce(per.n, 0) AS BIGINT) AS tx_count,
       CAST(per.m AS BIGINT) AS total_mass, CAST(coalesce(per.v, 0) AS BIGINT) AS output_value
FROM blocks b LEFT JOIN per ON unhex(regexp_replace(b.hash, '[ \t\r\n]', '', 'g')) = per.block_hash
