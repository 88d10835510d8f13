SELECT 'blocks' AS table_name, hash AS row_key, 'version' AS column_name, CAST(version AS BIGINT) AS value FROM blocks WHERE version NOT BETWEEN -32768 AND 32767
UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), 'index', index FROM transactions_inputs WHERE index NOT BETWEEN -32768 AND 32767
UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), 'previous_outpoint_index', previous_outpoint_index FROM transactions_inputs WHERE previous_outpoint_index NOT BETWEEN -32768 AND 32767
UNION ALL SELECT 'transactions_inputs', CAST(id AS VARCHAR), 'sig_op_count', sig_op_count FROM transactions_inputs WHERE sig_op_count NOT BETWEEN -32768 AND 32767
UNION ALL SELECT 'transactions_outputs', CAST(id AS VARCHAR), 'index', index FROM transactions_outputs WHERE index NOT BETWEEN -32768 AND 32767
