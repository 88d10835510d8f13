SELECT script_type, count(*) AS outputs, CAST(coalesce(sum(amount), 0) AS BIGINT) AS value, count(DISTINCT address) AS addresses
FROM (SELECT script_public_key_type AS script_type, amount, substr(script_public_key_address, 7) AS address,
             row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn
      FROM transactions_outputs) o
WHERE rn = 1 GROUP BY script_type
