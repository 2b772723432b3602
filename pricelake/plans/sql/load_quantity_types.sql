-- Quantity type texts of accepted observations that the lookup lacks; the empty text is a value.
WITH {validated_feed}
SELECT DISTINCT quantity_type AS name FROM accepted
WHERE quantity_type IS NOT NULL AND quantity_type NOT IN (SELECT name FROM quantity_types)
