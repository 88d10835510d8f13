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
chain AS (SELECT h AS hash, CAST(min(depth) AS BIGINT) AS depth FROM walk GROUP BY h),
mo AS (SELECT transaction_id, amount FROM (SELECT unhex(transaction_id) AS transaction_id, amount,
         row_number() OVER (PARTITION BY unhex(transaction_id), index ORDER BY id) AS rn FROM transactions_outputs) o WHERE rn = 1),
v AS (SELECT transaction_id, sum(amount) AS s FROM mo GROUP BY 1),
acc AS (SELECT unhex(transaction_id) AS transaction_id, unhex(accepting_block_hash) AS block_hash FROM transactions WHERE accepting_block_hash IS NOT NULL),
per AS (SELECT acc.block_hash, count(*) AS n, sum(v.s) AS value FROM acc LEFT JOIN v ON acc.transaction_id = v.transaction_id GROUP BY 1)
SELECT chain.hash, chain.depth, CAST(coalesce(per.n, 0) AS BIGINT) AS accepted_transactions, CAST(coalesce(per.value, 0) AS BIGINT) AS output_value
FROM chain LEFT JOIN per ON chain.hash = per.block_hash
