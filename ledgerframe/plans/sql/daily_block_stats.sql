SELECT CAST("timestamp" AS DATE) AS day, count(*) AS blocks, avg(difficulty) AS mean_difficulty,
       min(blue_score) AS min_blue_score, max(blue_score) AS max_blue_score,
       count(*) FILTER (WHERE len(merge_set_reds_hashes) > 0) AS red_blocks,
       avg(coalesce(len(parents), 0)) AS mean_parents
FROM blocks WHERE "timestamp" IS NOT NULL GROUP BY 1
