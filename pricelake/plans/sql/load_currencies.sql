-- Cleaned currency codes of accepted observations that the lookup lacks, each named after its code.
WITH {validated_feed}
SELECT DISTINCT currency_code, currency_code AS name FROM accepted
WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT currency_code FROM currencies)
