SELECT substr(address, 7) AS address,
       unhex(regexp_replace(transaction_id, '[ \t\r\n]', '', 'g')) AS transaction_id,
       block_time
FROM tx_id_address_mapping
