-- Offers at least 10% below their last recorded earlier price.
WITH last AS (
  SELECT store_product_id, arg_max(price, (recorded_at, history_id)) AS previous_price
  FROM product_availability_history WHERE price IS NOT NULL GROUP BY store_product_id
)
SELECT sp.store_product_id, s.name AS store_name, p.name AS product_name, l.previous_price, sp.price,
       CAST((l.previous_price - sp.price) / l.previous_price AS DOUBLE) AS drop_share
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
JOIN last l ON l.store_product_id = sp.store_product_id
WHERE sp.price IS NOT NULL AND l.previous_price > 0 AND (l.previous_price - sp.price) / l.previous_price >= 0.10
