SELECT 'transactions_outputs' AS table_name, substr(script_public_key_address, 1, 6) AS prefix, count(*) AS rows, count(DISTINCT script_public_key_address) AS distinct_addresses
FROM transactions_outputs WHERE script_public_key_address IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'tx_id_address_mapping', substr(address, 1, 6), count(*), count(DISTINCT address) FROM tx_id_address_mapping WHERE address IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'address_labels', substr(address, 1, 6), count(*), count(DISTINCT address) FROM address_labels WHERE address IS NOT NULL GROUP BY 2
