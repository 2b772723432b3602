-- Refused observations per store, run and reason, with the smallest seq of each group.
WITH {validated_feed}
SELECT store, run_id, reason, count(*) AS rows, min(seq) AS first_seq
FROM validated WHERE reason IS NOT NULL
GROUP BY store, run_id, reason
