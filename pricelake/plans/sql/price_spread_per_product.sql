-- Lowest and highest price of products whose priced offers span two or more stores.
SELECT p.product_id, p.name AS product_name, count(DISTINCT s.name) AS store_count,
       min(sp.price) AS min_price, max(sp.price) AS max_price, max(sp.price) - min(sp.price) AS spread,
       CASE WHEN min(sp.price) > 0 THEN CAST((max(sp.price) - min(sp.price)) / min(sp.price) AS DOUBLE) END AS spread_ratio
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
WHERE sp.price IS NOT NULL
GROUP BY p.product_id, p.name
HAVING count(DISTINCT s.name) >= 2
