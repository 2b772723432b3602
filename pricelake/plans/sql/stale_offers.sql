-- Offers not seen for more than 7 days before their store's latest observation.
WITH latest AS (SELECT supermarket_id, max(last_seen_at) AS latest FROM store_products GROUP BY supermarket_id)
SELECT sp.store_product_id, s.name AS store_name, p.name AS product_name, sp.external_store_sku, sp.last_seen_at,
       CAST(floor((epoch_us(l.latest) - epoch_us(sp.last_seen_at)) / 86400000000) AS INTEGER) AS days_behind
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
JOIN latest l ON l.supermarket_id = sp.supermarket_id
WHERE sp.last_seen_at IS NOT NULL AND sp.last_seen_at < l.latest - INTERVAL 7 DAY
