SELECT CAST(floor(block_time / 3600000) * 3600000 AS BIGINT) AS hour_ms, count(*) AS transactions,
       count(*) FILTER (WHERE accepting_block_hash IS NOT NULL) AS accepted
FROM transactions WHERE block_time IS NOT NULL GROUP BY 1
