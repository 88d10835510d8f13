SELECT transaction_id, index, amount, script_public_key, script_public_key_address
FROM (
  SELECT unhex(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) AS transaction_id,
         CAST(index AS SMALLINT) AS index,
         amount,
         unhex(regexp_replace(script_public_key, '[ \t\r\n]', '', 'g')) AS script_public_key,
         substr(script_public_key_address, 7) AS script_public_key_address,
         row_number() OVER (PARTITION BY unhex(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')), index ORDER BY id) AS rn
  FROM transactions_outputs
) x
WHERE rn = 1
