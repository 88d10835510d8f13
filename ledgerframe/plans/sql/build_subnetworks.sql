SELECT CAST(row_number() OVER (ORDER BY subnetwork_id) AS INTEGER) AS id, subnetwork_id
FROM (SELECT DISTINCT subnetwork_id FROM transactions) d
