SELECT key, value FROM vars
UNION ALL
SELECT 'schema_version' AS key, '1' AS value
