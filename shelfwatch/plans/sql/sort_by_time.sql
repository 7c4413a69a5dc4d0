-- Positions of each snapshot within its book, both directions.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store)
SELECT entry_id, book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY observed_at, entry_id) AS oldest_first,
       row_number() OVER (PARTITION BY book_id ORDER BY observed_at DESC, entry_id DESC) AS newest_first
FROM h
