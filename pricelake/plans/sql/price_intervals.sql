-- Validity intervals of each offer's values from its change history.
WITH h AS (
  SELECT h.store_product_id, h.recorded_at, h.price, h.unit_price, h.availability_status_id,
         lag(h.recorded_at) OVER w AS prev_at, row_number() OVER w AS interval_no
  FROM product_availability_history h
  JOIN store_products sp ON h.store_product_id = sp.store_product_id
  WINDOW w AS (PARTITION BY h.store_product_id ORDER BY h.recorded_at, h.history_id)
), n AS (
  SELECT store_product_id, count(*) AS n, max(recorded_at) AS last_at FROM h GROUP BY store_product_id
)
SELECT h.store_product_id, coalesce(h.prev_at, sp.first_seen_at) AS valid_from, h.recorded_at AS valid_to,
       h.price, h.unit_price, h.availability_status_id, CAST(h.interval_no AS INTEGER) AS interval_no
FROM h JOIN store_products sp ON h.store_product_id = sp.store_product_id
UNION ALL
SELECT sp.store_product_id, coalesce(n.last_at, sp.first_seen_at), NULL, sp.price, sp.unit_price,
       sp.availability_status_id, CAST(coalesce(n.n, 0) + 1 AS INTEGER)
FROM store_products sp LEFT JOIN n ON n.store_product_id = sp.store_product_id
