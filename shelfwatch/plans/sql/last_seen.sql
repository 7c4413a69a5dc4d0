-- Latest snapshot time per stored book.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store)
SELECT book_id, max(observed_at) AS last_seen FROM h GROUP BY book_id
