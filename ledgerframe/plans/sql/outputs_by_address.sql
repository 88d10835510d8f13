WITH mo AS (
  SELECT transaction_id, index, amount, script_public_key, script_public_key_address
  FROM (SELECT unhex(transaction_id) AS transaction_id, CAST(index AS SMALLINT) AS index, amount,
               unhex(script_public_key) AS script_public_key, substr(script_public_key_address, 7) AS script_public_key_address,
               row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn
        FROM transactions_outputs) o WHERE rn = 1
)
SELECT * FROM mo WHERE script_public_key_address IN (SELECT substr(address, 7) FROM address_labels)
