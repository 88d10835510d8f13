SELECT substr(address, 7) AS address, date_add(DATE '1970-01-01', CAST(floor(block_time / 86400000) AS INTEGER)) AS day, count(*) AS tx_count
FROM tx_id_address_mapping GROUP BY 1, 2
