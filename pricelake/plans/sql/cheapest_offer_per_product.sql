-- Per product: lowest price, the store offering it and the number of priced offers.
WITH o AS (
  SELECT p.product_id, p.name AS product_name, s.name AS store_name, sp.price, sp.currency_code, sp.url,
         sp.external_store_sku
  FROM store_products sp
  JOIN products p ON sp.product_id = p.product_id
  JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
  WHERE sp.price IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY price, store_name, external_store_sku ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY product_id) AS offer_count
  FROM o
)
SELECT product_id, product_name, store_name, price, currency_code, url, offer_count FROM ranked WHERE rn = 1
