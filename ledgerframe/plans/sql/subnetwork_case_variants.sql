WITH c AS (SELECT subnetwork_id, count(*) AS transactions FROM transactions WHERE subnetwork_id IS NOT NULL GROUP BY 1)
SELECT lower(subnetwork_id) AS lowered, subnetwork_id, transactions FROM c
WHERE lower(subnetwork_id) IN (SELECT lower(subnetwork_id) FROM c GROUP BY 1 HAVING count(*) >= 2)
