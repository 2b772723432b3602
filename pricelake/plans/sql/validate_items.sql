-- Validation verdict per observation: accepted, or the first failing rule as the reason.
WITH {validated_feed}
SELECT seq, store, reason IS NULL AS accepted, reason FROM validated
