SELECT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) AS hash,
       unhex(regexp_replace(accepted_id_merkle_root, '[ \t\r\n]', '', 'g')) AS accepted_id_merkle_root,
       difficulty,
       CASE WHEN len(merge_set_blues_hashes) > 0 THEN list_transform(merge_set_blues_hashes, lambda x: unhex(regexp_replace(x, '[ \t\r\n]', '', 'g'))) END AS merge_set_blues_hashes,
       CASE WHEN len(merge_set_reds_hashes) > 0 THEN list_transform(merge_set_reds_hashes, lambda x: unhex(regexp_replace(x, '[ \t\r\n]', '', 'g'))) END AS merge_set_reds_hashes,
       unhex(regexp_replace(selected_parent_hash, '[ \t\r\n]', '', 'g')) AS selected_parent_hash,
       CAST(bits AS BIGINT) AS bits,
       blue_score,
       encode(blue_work) AS blue_work,
       daa_score,
       unhex(regexp_replace(hash_merkle_root, '[ \t\r\n]', '', 'g')) AS hash_merkle_root,
       encode(nonce) AS nonce,
       CASE WHEN len(parents) > 0 THEN list_transform(parents, lambda x: unhex(regexp_replace(x, '[ \t\r\n]', '', 'g'))) END AS parents,
       unhex(CASE WHEN length(pruning_point) % 2 = 1 THEN '0' || pruning_point ELSE pruning_point END) AS pruning_point,
       (epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000 AS "timestamp",
       unhex(regexp_replace(utxo_commitment, '[ \t\r\n]', '', 'g')) AS utxo_commitment,
       CAST(version AS SMALLINT) AS version
FROM blocks
