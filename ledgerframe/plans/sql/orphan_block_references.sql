WITH known AS (SELECT DISTINCT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) AS h FROM blocks),
refs AS (
  SELECT 'blocks' AS source_table, c AS source_column, unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) AS row_key, unnest(a) AS r FROM blocks,
    LATERAL (VALUES ('parents', parents), ('merge_set_blues_hashes', merge_set_blues_hashes), ('merge_set_reds_hashes', merge_set_reds_hashes)) x(c, a)
  UNION ALL SELECT 'blocks', 'selected_parent_hash', unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')), selected_parent_hash FROM blocks
  UNION ALL SELECT 'blocks', 'pruning_point', unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')),
         CASE WHEN length(pruning_point) % 2 = 1 THEN '0' || pruning_point ELSE pruning_point END FROM blocks
  UNION ALL SELECT 'transactions', 'block_hash', unhex(transaction_id), unnest(block_hash) FROM transactions
  UNION ALL SELECT 'transactions', 'accepting_block_hash', unhex(transaction_id), accepting_block_hash FROM transactions
)
SELECT DISTINCT source_table, source_column, row_key, unhex(regexp_replace(r, '[ \t\r\n]', '', 'g')) AS missing_hash
FROM refs
WHERE r IS NOT NULL AND unhex(regexp_replace(r, '[ \t\r\n]', '', 'g')) NOT IN (SELECT h FROM known)
