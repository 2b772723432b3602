-- Products offered by at least two stores with each store's lowest price.
WITH o AS (
  SELECT p.product_id, p.name AS product_name, s.name AS store_name, sp.price
  FROM store_products sp
  JOIN products p ON sp.product_id = p.product_id
  JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
), per_store AS (
  SELECT product_id, product_name, store_name, min(price) AS min_price FROM o GROUP BY ALL
)
SELECT product_id, product_name,
       min(CASE WHEN store_name = 'coop' THEN min_price END) AS coop,
       min(CASE WHEN store_name = 'hemkop' THEN min_price END) AS hemkop,
       min(CASE WHEN store_name = 'ica' THEN min_price END) AS ica,
       min(CASE WHEN store_name = 'mathem' THEN min_price END) AS mathem,
       min(CASE WHEN store_name = 'willys' THEN min_price END) AS willys,
       arg_min(store_name, (min_price, store_name)) FILTER (WHERE min_price IS NOT NULL) AS cheapest_store
FROM per_store
GROUP BY product_id, product_name
HAVING count(DISTINCT store_name) >= 2
