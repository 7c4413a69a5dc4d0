-- The two newest snapshots of each book.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY observed_at DESC, entry_id DESC) AS rn FROM h)
SELECT entry_id, book_id, CAST(rn AS INTEGER) AS rank_newest, observed_at, price FROM r WHERE rn <= 2
