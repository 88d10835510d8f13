WITH subnetworks AS (
  SELECT CAST(row_number() OVER (ORDER BY subnetwork_id) AS INTEGER) AS id, subnetwork_id
  FROM (SELECT DISTINCT subnetwork_id FROM transactions) d
)
SELECT unhex(regexp_replace(t.transaction_id, '[ \t\r\n]', '', 'g')) AS transaction_id,
       s.id AS subnetwork_id,
       unhex(regexp_replace(t.hash, '[ \t\r\n]', '', 'g')) AS hash,
       CAST(trim(t.mass) AS INTEGER) AS mass,
       CAST(NULL AS BLOB) AS payload,
       t.block_time
FROM transactions t JOIN subnetworks s ON t.subnetwork_id = s.subnetwork_id
