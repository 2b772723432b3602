-- Stored nutrition documents of offers of products matching 'ost'.
SELECT p.name AS product_name, s.name AS store_name, sp.nutrition_raw
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
WHERE p.name ILIKE '%ost%' AND sp.nutrition_raw IS NOT NULL
ORDER BY store_name ASC NULLS LAST, product_name ASC NULLS LAST, nutrition_raw ASC NULLS LAST
