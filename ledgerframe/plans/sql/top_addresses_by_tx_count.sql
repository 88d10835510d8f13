SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, address) AS INTEGER) AS rank, address, tx_count
FROM (SELECT substr(address, 7) AS address, count(*) AS tx_count FROM tx_id_address_mapping GROUP BY 1) c
ORDER BY tx_count DESC, address LIMIT 100
