SELECT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) AS hash, blue_score, daa_score,
       (epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000 AS "timestamp"
FROM blocks WHERE blue_score IS NOT NULL ORDER BY blue_score, 1
