WITH newest AS (SELECT address, name FROM (
                  SELECT address, name, row_number() OVER (PARTITION BY address ORDER BY updated_at DESC, label_id DESC) AS rn
                  FROM address_labels) l WHERE rn = 1 AND name IS NOT NULL),
known AS (SELECT substr(address, 7) AS address, name FROM newest),
stats AS (SELECT substr(address, 7) AS address, count(*) AS tx_count, min(block_time) AS first_seen, max(block_time) AS last_seen
          FROM tx_id_address_mapping GROUP BY 1)
SELECT known.address, known.name, CAST(coalesce(stats.tx_count, 0) AS BIGINT) AS tx_count, stats.first_seen, stats.last_seen
FROM known LEFT JOIN stats ON known.address = stats.address
