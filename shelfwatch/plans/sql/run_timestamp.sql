-- Stored ISO stamps read as instants and written back.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store)
SELECT entry_id, observed_at AS observed_at_ts,
       strftime(observed_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(observed_at) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(observed_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' AS stamp_text
FROM h
