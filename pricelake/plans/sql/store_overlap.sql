-- Products offered by both stores of each store pair.
WITH ps AS (
  SELECT DISTINCT sp.product_id, s.name AS store_name
  FROM store_products sp
  JOIN products p ON sp.product_id = p.product_id
  JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
), pairs AS (
  SELECT a.name AS store_a, b.name AS store_b FROM supermarkets a JOIN supermarkets b ON a.name < b.name
), shared AS (
  SELECT x.store_name AS store_a, y.store_name AS store_b, count(DISTINCT x.product_id) AS n
  FROM ps x JOIN ps y ON x.product_id = y.product_id AND x.store_name < y.store_name
  GROUP BY ALL
)
SELECT DISTINCT pairs.store_a, pairs.store_b, coalesce(shared.n, 0) AS shared_products
FROM pairs LEFT JOIN shared ON pairs.store_a = shared.store_a AND pairs.store_b = shared.store_b
