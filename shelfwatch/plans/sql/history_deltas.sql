-- Each snapshot minus the previous price of its book.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store)
SELECT entry_id, book_id, observed_at, price,
       price - lag(price) OVER (PARTITION BY book_id ORDER BY observed_at, entry_id) AS delta FROM h
