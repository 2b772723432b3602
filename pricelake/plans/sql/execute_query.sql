-- Offers and lowest price per store among offers priced at 0 or more.
SELECT s.name AS store_name, count(*) AS offers, min(sp.price) AS min_price
FROM store_products sp JOIN supermarkets s ON sp.supermarket_id = s.supermarket_id
WHERE sp.price >= 0
GROUP BY s.name
