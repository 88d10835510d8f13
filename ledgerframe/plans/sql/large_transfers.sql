WITH mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1), acc AS (SELECT unhex(transaction_id) AS transaction_id, block_time FROM transactions WHERE accepting_block_hash IS NOT NULL),
t AS (SELECT transaction_id, count(*) AS n, sum(amount) AS v FROM mo GROUP BY transaction_id)
SELECT acc.transaction_id, acc.block_time, CAST(coalesce(t.n, 0) AS BIGINT) AS output_count, CAST(coalesce(t.v, 0) AS BIGINT) AS output_value
FROM acc LEFT JOIN t ON acc.transaction_id = t.transaction_id
WHERE coalesce(t.v, 0) >= 10000000000
