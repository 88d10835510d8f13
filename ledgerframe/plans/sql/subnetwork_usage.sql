WITH d AS (SELECT CAST(row_number() OVER (ORDER BY subnetwork_id) AS INTEGER) AS id, subnetwork_id
           FROM (SELECT DISTINCT subnetwork_id FROM transactions) x)
SELECT d.id, d.subnetwork_id, count(*) AS transactions, CAST(sum(CAST(trim(t.mass) AS INTEGER)) AS BIGINT) AS total_mass,
       count(*) FILTER (WHERE t.mass IS NULL) AS null_mass
FROM d JOIN transactions t ON t.subnetwork_id = d.subnetwork_id GROUP BY d.id, d.subnetwork_id
