SELECT substr(address, 7) AS address, min(block_time) AS first_seen, max(block_time) AS last_seen, count(*) AS tx_count
FROM tx_id_address_mapping GROUP BY 1
