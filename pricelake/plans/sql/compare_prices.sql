-- Every offer of products matching 'yoghurt', by product name then price.
SELECT p.name AS product_name, s.name AS store_name, sp.price, sp.currency_code, sp.unit_price,
       u.abbreviation AS unit_abbrev, sp.url
FROM store_products sp
JOIN products p ON sp.product_id = p.product_id
JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
LEFT JOIN units u ON sp.unit_id = u.unit_id
WHERE p.name ILIKE '%yoghurt%'
ORDER BY product_name ASC NULLS LAST, price ASC NULLS LAST, store_name ASC NULLS LAST,
         currency_code ASC NULLS LAST, unit_price ASC NULLS LAST, unit_abbrev ASC NULLS LAST, url ASC NULLS LAST
