-- Values in effect at 2026-04-01 00:00 UTC per offer seen by then.
WITH after AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.store_product_id ORDER BY h.recorded_at, h.history_id) AS rn
  FROM product_availability_history h
  WHERE h.recorded_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND h.store_product_id IN (SELECT store_product_id FROM store_products)
)
SELECT sp.store_product_id,
       CASE WHEN a.store_product_id IS NOT NULL THEN a.price ELSE sp.price END AS price,
       CASE WHEN a.store_product_id IS NOT NULL THEN a.unit_price ELSE sp.unit_price END AS unit_price,
       CASE WHEN a.store_product_id IS NOT NULL THEN a.availability_status_id ELSE sp.availability_status_id END
         AS availability_status_id
FROM store_products sp LEFT JOIN after a ON a.store_product_id = sp.store_product_id AND a.rn = 1
WHERE sp.first_seen_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
