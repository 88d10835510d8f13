WITH mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1),
tx AS (SELECT unhex(transaction_id) AS transaction_id, date_add(DATE '1970-01-01', CAST(floor(block_time / 86400000) AS INTEGER)) AS day,
              accepting_block_hash IS NOT NULL AS accepted
       FROM transactions WHERE block_time IS NOT NULL),
per AS (SELECT day, count(*) AS transactions, count(*) FILTER (WHERE accepted) AS accepted FROM tx GROUP BY day),
val AS (SELECT tx.day, sum(v.s) AS output_value FROM tx JOIN (SELECT transaction_id, sum(amount) AS s FROM mo GROUP BY transaction_id) v
        ON tx.transaction_id = v.transaction_id GROUP BY tx.day),
act AS (SELECT date_add(DATE '1970-01-01', CAST(floor(block_time / 86400000) AS INTEGER)) AS day, count(DISTINCT substr(address, 7)) AS n
        FROM tx_id_address_mapping WHERE block_time IS NOT NULL GROUP BY 1)
SELECT per.day, per.transactions, per.accepted, CAST(coalesce(val.output_value, 0) AS BIGINT) AS output_value,
       CAST(coalesce(act.n, 0) AS BIGINT) AS active_addresses
FROM per LEFT JOIN val ON per.day = val.day LEFT JOIN act ON per.day = act.day
