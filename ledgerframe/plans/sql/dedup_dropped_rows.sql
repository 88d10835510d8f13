WITH i AS (
  SELECT id, unhex(transaction_id) AS t, index AS x, unhex(previous_outpoint_hash) AS ph, previous_outpoint_index AS pi,
         unhex(signature_script) AS ss, sig_op_count AS sc
  FROM transactions_inputs
),
iw AS (
  SELECT *, first_value(id) OVER w AS wid, first_value(ph) OVER w AS wph, first_value(pi) OVER w AS wpi,
         first_value(ss) OVER w AS wss, first_value(sc) OVER w AS wsc
  FROM i WINDOW w AS (PARTITION BY t, x ORDER BY id)
),
o AS (
  SELECT id, unhex(transaction_id) AS t, index AS x, amount AS am, unhex(script_public_key) AS spk, substr(script_public_key_address, 7) AS ad
  FROM transactions_outputs
),
ow AS (
  SELECT *, first_value(id) OVER w AS wid, first_value(am) OVER w AS wam, first_value(spk) OVER w AS wspk, first_value(ad) OVER w AS wad
  FROM o WINDOW w AS (PARTITION BY t, x ORDER BY id)
)
SELECT 'transactions_inputs' AS table_name, id, wid AS winner_id,
       (ph IS NOT DISTINCT FROM wph AND pi IS NOT DISTINCT FROM wpi AND ss IS NOT DISTINCT FROM wss AND sc IS NOT DISTINCT FROM wsc) AS same_content
FROM iw WHERE id <> wid
UNION ALL
SELECT 'transactions_outputs', id, wid,
       (am IS NOT DISTINCT FROM wam AND spk IS NOT DISTINCT FROM wspk AND ad IS NOT DISTINCT FROM wad)
FROM ow WHERE id <> wid
