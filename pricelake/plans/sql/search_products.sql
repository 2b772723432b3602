-- Offers whose product name contains 'mjölk', cheapest first, 20 rows.
SELECT p.name AS product_name, s.name AS store_name, sp.price, sp.currency_code, sp.url,
       c.name AS category, pc.name AS parent_category
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN categories pc ON c.parent_category_id = pc.category_id
WHERE p.name ILIKE '%mjölk%'
ORDER BY price ASC NULLS LAST, product_name ASC NULLS LAST, store_name ASC NULLS LAST,
         currency_code ASC NULLS LAST, url ASC NULLS LAST, category ASC NULLS LAST, parent_category ASC NULLS LAST
LIMIT 20
