-- Offers whose product's own category name contains 'frukt', 50 rows.
SELECT p.name AS product_name, s.name AS store_name, sp.price, sp.currency_code, sp.url
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
JOIN categories c ON p.category_id = c.category_id
WHERE c.name ILIKE '%frukt%'
ORDER BY product_name ASC NULLS LAST, price ASC NULLS LAST, store_name ASC NULLS LAST,
         currency_code ASC NULLS LAST, url ASC NULLS LAST
LIMIT 50
