SELECT id, 'transaction_id' AS column_name, CAST(length(transaction_id) AS INTEGER) AS length FROM tx_id_address_mapping WHERE length(transaction_id) > 64
UNION ALL
SELECT id, 'address', CAST(length(address) AS INTEGER) FROM tx_id_address_mapping WHERE length(address) > 70
