-- Current offers and priced offers per store and availability status.
SELECT s.name AS store_name, st.name AS availability, count(*) AS offers, count(sp.price) AS priced
FROM store_products sp
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
LEFT JOIN availability_statuses st ON sp.availability_status_id = st.availability_status_id
GROUP BY ALL
