-- Rows, distinct observations and extra copies per store and run.
SELECT store, run_id, count(*) AS rows, count(DISTINCT seq) AS distinct_rows, count(*) - count(DISTINCT seq) AS extra_copies
FROM feed_items GROUP BY store, run_id
