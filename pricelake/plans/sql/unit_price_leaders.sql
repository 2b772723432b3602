-- Per category and unit, the offer with the lowest positive unit price.
WITH o AS (
  SELECT c.category_id, c.name AS category, u.abbreviation AS unit_abbrev, sp.unit_price, s.name AS store_name,
         p.name AS product_name, sp.price, sp.external_store_sku
  FROM store_products sp
  JOIN products p ON sp.product_id = p.product_id
  JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
  JOIN categories c ON p.category_id = c.category_id
  JOIN units u ON sp.unit_id = u.unit_id
  WHERE sp.unit_price > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id, unit_abbrev
    ORDER BY unit_price, store_name ASC NULLS LAST, product_name ASC NULLS LAST, external_store_sku ASC NULLS LAST) AS rn
  FROM o
)
SELECT category_id, category, unit_abbrev, unit_price, store_name, product_name, price FROM ranked WHERE rn = 1
