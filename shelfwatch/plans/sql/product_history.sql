-- Snapshots of the detail page's default book (lowest stored id with history), oldest first.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store)
SELECT row_number() OVER (ORDER BY observed_at, entry_id) AS position, entry_id, observed_at, price, availability
FROM h WHERE book_id = (SELECT min(book_id) FROM price_store)
