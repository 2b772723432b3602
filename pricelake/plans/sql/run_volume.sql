-- Per store and run: observations, distinct offer identities (name, category, subcategory, SKU; NULLs count),
-- rejected observations and the time window covered.
WITH {validated_feed}
SELECT store, run_id, count(*) AS items,
       count(DISTINCT [name, category, subcategory, product_id]) AS offers,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM validated GROUP BY store, run_id
