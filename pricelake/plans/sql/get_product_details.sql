-- Every attribute of offers of products matching 'mjölk'.
SELECT p.name AS product_name, s.name AS store_name, sp.price, sp.currency_code, sp.unit_price, sp.unit_quantity,
       u.name AS unit_name, u.abbreviation AS unit_abbrev, qt.name AS quantity_type, st.name AS availability,
       sp.nutrition_raw, sp.url, c.name AS category, pc.name AS parent_category, sp.first_seen_at, sp.last_seen_at
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
LEFT JOIN units u ON sp.unit_id = u.unit_id
LEFT JOIN quantity_types qt ON sp.quantity_type_id = qt.quantity_type_id
LEFT JOIN availability_statuses st ON sp.availability_status_id = st.availability_status_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN categories pc ON c.parent_category_id = pc.category_id
WHERE p.name ILIKE '%mjölk%'
ORDER BY store_name ASC NULLS LAST, product_name ASC NULLS LAST, price ASC NULLS LAST, currency_code ASC NULLS LAST,
         unit_price ASC NULLS LAST, unit_quantity ASC NULLS LAST, unit_name ASC NULLS LAST, unit_abbrev ASC NULLS LAST,
         quantity_type ASC NULLS LAST, availability ASC NULLS LAST, nutrition_raw ASC NULLS LAST, url ASC NULLS LAST,
         category ASC NULLS LAST, parent_category ASC NULLS LAST, first_seen_at ASC NULLS LAST, last_seen_at ASC NULLS LAST
