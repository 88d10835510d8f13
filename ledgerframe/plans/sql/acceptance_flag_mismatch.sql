SELECT transaction_id, is_accepted, accepting_block_hash IS NOT NULL AS has_accepting_block
FROM transactions
WHERE is_accepted IS NULL OR (is_accepted AND accepting_block_hash IS NULL) OR (NOT is_accepted AND accepting_block_hash IS NOT NULL)
