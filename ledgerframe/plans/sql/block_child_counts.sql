WITH links AS (SELECT DISTINCT unhex(regexp_replace(hash, '[ \t\r\n]', '', 'g')) AS child, unhex(p) AS parent
               FROM (SELECT hash, unnest(parents) AS p FROM blocks) x WHERE p IS NOT NULL),
c AS (SELECT parent, count(*) AS n FROM links GROUP BY parent)
SELECT unhex(regexp_replace(b.hash, '[ \t\r\n]', '', 'g')) AS hash, CAST(coalesce(c.n, 0) AS INTEGER) AS children, coalesce(c.n, 0) = 0 AS is_tip
FROM blocks b LEFT JOIN c ON unhex(regexp_replace(b.hash, '[ \t\r\n]', '', 'g')) = c.parent
