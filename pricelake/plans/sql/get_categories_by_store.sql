-- Offers of the store 'willys' per (category, parent category).
SELECT c.name AS category, pc.name AS parent_category, count(*) AS product_count
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
JOIN categories c ON p.category_id = c.category_id
LEFT JOIN categories pc ON c.parent_category_id = pc.category_id
WHERE s.name = 'willys'
GROUP BY c.name, pc.name
ORDER BY product_count DESC, category ASC NULLS LAST, parent_category ASC NULLS LAST
