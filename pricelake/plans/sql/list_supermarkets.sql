-- Offers, earliest first-seen and latest last-seen per supermarket.
SELECT s.name AS store_name, coalesce(o.n, 0) AS product_count, o.earliest_data, o.latest_data
FROM supermarkets s
LEFT JOIN (
  SELECT supermarket_id, count(*) AS n, min(first_seen_at) AS earliest_data, max(last_seen_at) AS latest_data
  FROM store_products GROUP BY supermarket_id
) o ON s.supermarket_id = o.supermarket_id
ORDER BY store_name ASC NULLS LAST, product_count, earliest_data
