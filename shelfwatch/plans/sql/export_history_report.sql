-- Every snapshot of every catalogue row, by title, catalogue row and time.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), cat AS (SELECT b.book_id, b.title, b.link, b.rating, CAST(b.first_seen AS TIMESTAMPTZ) AS first_seen, r.price AS current_price, r.availability, r.observed_at AS last_updated, r.entry_id, r.observed_text FROM (SELECT *, rank() OVER (PARTITION BY book_id ORDER BY observed_at DESC) AS rk FROM h) r JOIN book_store b ON b.book_id = r.book_id WHERE r.rk = 1)
SELECT row_number() OVER (ORDER BY c.title, c.entry_id, h.observed_at, h.entry_id) AS position, c.title,
       CAST(printf('%.2f', h.price) AS DOUBLE) AS price, h.availability, strftime(h.observed_at, '%Y-%m-%d %H:%M') AS observed_at
FROM cat c JOIN h ON h.book_id = c.book_id
