-- Offer counts per store, category and parent category.
SELECT s.name AS store_name, c.name AS category, pc.name AS parent_category, count(*) AS offer_count
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
JOIN categories c ON p.category_id = c.category_id
LEFT JOIN categories pc ON c.parent_category_id = pc.category_id
GROUP BY ALL
