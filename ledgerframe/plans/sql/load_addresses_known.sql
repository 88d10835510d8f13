SELECT substr(address, 7) AS address, name FROM (
  SELECT address, name, row_number() OVER (PARTITION BY address ORDER BY updated_at DESC, label_id DESC) AS rn
  FROM address_labels) l
WHERE rn = 1 AND name IS NOT NULL
