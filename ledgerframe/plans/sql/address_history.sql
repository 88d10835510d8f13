SELECT substr(address, 7) AS address, unhex(transaction_id) AS transaction_id, block_time
FROM tx_id_address_mapping
WHERE substr(address, 7) IN (SELECT substr(address, 7) FROM address_labels)
ORDER BY 1, 3, 2
