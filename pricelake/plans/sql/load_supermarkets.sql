-- Existing supermarkets unchanged, plus one new row per store of accepted observations that has none,
-- dated by the store's earliest accepted observation.
WITH {validated_feed}
SELECT name, created_at, updated_at, false AS is_new FROM supermarkets
UNION ALL
SELECT store, min(observed_at), min(observed_at), true FROM accepted
WHERE store NOT IN (SELECT name FROM supermarkets)
GROUP BY store
