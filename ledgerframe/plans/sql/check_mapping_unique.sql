SELECT transaction_id, address, count(*) AS rows FROM tx_id_address_mapping
WHERE transaction_id IS NOT NULL AND address IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
