SELECT transaction_id, CAST(count(*) AS INTEGER) AS blocks
FROM (SELECT DISTINCT unhex(transaction_id) AS transaction_id, unhex(e) AS block_hash
      FROM (SELECT transaction_id, unnest(block_hash) AS e FROM transactions) x) d
GROUP BY transaction_id HAVING count(*) >= 2
