-- Snapshots whose price differs from the previous snapshot of the same book.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), l AS (SELECT *, lag(price) OVER (PARTITION BY book_id ORDER BY observed_at, entry_id) AS previous_price FROM h)
SELECT l.book_id, b.title, l.entry_id, l.observed_at, l.previous_price, l.price AS new_price, l.price - l.previous_price AS difference
FROM l LEFT JOIN book_store b ON b.book_id = l.book_id
WHERE l.previous_price IS NOT NULL AND l.price <> l.previous_price
