-- Distinct products per (category, parent category).
SELECT c.name AS category, pc.name AS parent_category, count(DISTINCT p.product_id) AS product_count
FROM products p
JOIN categories c ON p.category_id = c.category_id
LEFT JOIN categories pc ON c.parent_category_id = pc.category_id
GROUP BY c.name, pc.name
ORDER BY product_count DESC, category ASC NULLS LAST, parent_category ASC NULLS LAST
