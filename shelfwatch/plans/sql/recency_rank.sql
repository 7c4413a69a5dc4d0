-- Snapshots numbered from the newest within each book.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store)
SELECT entry_id, book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY observed_at DESC, entry_id DESC) AS INTEGER) AS rank_newest FROM h
