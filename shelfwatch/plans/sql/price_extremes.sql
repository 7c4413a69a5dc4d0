-- First dearest and first cheapest catalogue row in (title, entry_id) order.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), cat AS (SELECT b.book_id, b.title, b.link, b.rating, CAST(b.first_seen AS TIMESTAMPTZ) AS first_seen, r.price AS current_price, r.availability, r.observed_at AS last_updated, r.entry_id, r.observed_text FROM (SELECT *, rank() OVER (PARTITION BY book_id ORDER BY observed_at DESC) AS rk FROM h) r JOIN book_store b ON b.book_id = r.book_id WHERE r.rk = 1), d AS (SELECT entry_id, title, current_price FROM cat ORDER BY current_price DESC, title, entry_id LIMIT 1),
c AS (SELECT entry_id, title, current_price FROM cat ORDER BY current_price ASC, title, entry_id LIMIT 1)
SELECT d.entry_id AS dearest_entry_id, d.title AS dearest_title, d.current_price AS dearest_price,
       c.entry_id AS cheapest_entry_id, c.title AS cheapest_title, c.current_price AS cheapest_price
FROM d, c
