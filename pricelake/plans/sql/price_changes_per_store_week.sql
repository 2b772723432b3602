-- Recorded changes, changed offers and price changes per store and week.
WITH h AS (
  SELECT h.store_product_id, h.history_id, h.recorded_at, h.price, s.name AS store_name, sp.price AS cur_price,
         lead(h.price) OVER w AS next_price, lead(h.history_id) OVER w AS next_id
  FROM product_availability_history h
  JOIN store_products sp ON h.store_product_id = sp.store_product_id
  JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
  WINDOW w AS (PARTITION BY h.store_product_id ORDER BY h.recorded_at, h.history_id)
)
SELECT store_name, CAST(date_trunc('week', recorded_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS changes, count(DISTINCT store_product_id) AS offers_changed,
       count(*) FILTER (WHERE price IS DISTINCT FROM (CASE WHEN next_id IS NULL THEN cur_price ELSE next_price END))
         AS price_changes
FROM h GROUP BY ALL
