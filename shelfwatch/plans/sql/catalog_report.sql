-- Catalogue rows projected to the report columns.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), cat AS (SELECT b.book_id, b.title, b.link, b.rating, CAST(b.first_seen AS TIMESTAMPTZ) AS first_seen, r.price AS current_price, r.availability, r.observed_at AS last_updated, r.entry_id, r.observed_text FROM (SELECT *, rank() OVER (PARTITION BY book_id ORDER BY observed_at DESC) AS rk FROM h) r JOIN book_store b ON b.book_id = r.book_id WHERE r.rk = 1)
SELECT entry_id, title AS titulo, CAST(printf('%.2f', current_price) AS DOUBLE) AS precio, rating, availability AS disponibilidad,
       replace(substr(observed_text, 1, 16), 'T', ' ') AS ultima_actualizacion FROM cat
