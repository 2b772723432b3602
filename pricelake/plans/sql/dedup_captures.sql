-- Captures with repeated landings removed.
SELECT DISTINCT store, run_id, capture_seq, fetched_at, kind, url, status, body, context FROM captures
