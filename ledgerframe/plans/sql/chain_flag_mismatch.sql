WITH RECURSIVE b AS (
  SELECT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) AS h, unhex(regexp_replace(selected_parent_hash, '[ \t\r\n]', '', 'g')) AS sp,
         ltrim(lower(trim(blue_work)), '0') AS work, blue_score
  FROM blocks
),
tip AS (
  SELECT h, sp FROM b ORDER BY length(work) DESC NULLS LAST, work DESC NULLS LAST, blue_score DESC NULLS LAST, h LIMIT 1
),
walk(h, sp, depth) AS (
  SELECT h, sp, 0 FROM tip
  UNION ALL
  SELECT b.h, b.sp, walk.depth + 1 FROM walk JOIN b ON b.h = walk.sp
  WHERE walk.depth < (SELECT count(*) FROM blocks)
),
chain AS (SELECT h AS hash, CAST(min(depth) AS BIGINT) AS depth FROM walk GROUP BY h)
SELECT unhex(regexp_replace(bl.hash, '[ \t\r\n]', '', 'g')) AS hash, bl.is_chain_block,
       unhex(regexp_replace(bl.hash, '[ \t\r\n]', '', 'g')) IN (SELECT hash FROM chain) AS on_chain
FROM blocks bl
WHERE bl.is_chain_block IS NULL OR bl.is_chain_block <> (unhex(regexp_replace(bl.hash, '[ \t\r\n]', '', 'g')) IN (SELECT hash FROM chain))
