-- History of offers of products matching 'mjölk' in the 30 days before 2026-06-29 00:00 UTC.
SELECT p.name AS product_name, s.name AS store_name, h.price, h.unit_price, st.name AS availability, h.recorded_at,
       sp.price AS current_price, sp.unit_price AS current_unit_price
FROM product_availability_history h
JOIN store_products sp ON h.store_product_id = sp.store_product_id
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
LEFT JOIN availability_statuses st ON h.availability_status_id = st.availability_status_id
WHERE p.name ILIKE '%mjölk%' AND h.recorded_at >= TIMESTAMPTZ '2026-05-30 00:00:00+00'
ORDER BY recorded_at DESC, product_name ASC NULLS LAST, store_name ASC NULLS LAST, price ASC NULLS LAST,
         unit_price ASC NULLS LAST, availability ASC NULLS LAST, current_price ASC NULLS LAST,
         current_unit_price ASC NULLS LAST
