WITH mo AS (SELECT transaction_id, index, amount, address FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount, substr(script_public_key_address, 7) AS address, row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1), a AS (SELECT address FROM mo WHERE address IS NOT NULL)
SELECT address, CAST(count(*) AS DOUBLE) AS outputs FROM a GROUP BY address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM a)
