-- Display widths of the catalogue report columns.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), cat AS (SELECT b.book_id, b.title, b.link, b.rating, CAST(b.first_seen AS TIMESTAMPTZ) AS first_seen, r.price AS current_price, r.availability, r.observed_at AS last_updated, r.entry_id, r.observed_text FROM (SELECT *, rank() OVER (PARTITION BY book_id ORDER BY observed_at DESC) AS rk FROM h) r JOIN book_store b ON b.book_id = r.book_id WHERE r.rk = 1), r AS (SELECT title AS titulo, CAST(printf('%.2f', current_price) AS DOUBLE) AS precio, rating, availability AS disponibilidad,
       replace(substr(observed_text, 1, 16), 'T', ' ') AS ultima_actualizacion FROM cat),
m AS (SELECT max(CASE WHEN length(titulo) > 0 THEN length(titulo) END) AS c0,
             max(CASE WHEN precio <> 0 THEN length(CAST(precio AS VARCHAR)) END) AS c1,
             max(CASE WHEN rating <> 0 THEN length(CAST(rating AS VARCHAR)) END) AS c2,
             max(CASE WHEN length(disponibilidad) > 0 THEN length(disponibilidad) END) AS c3,
             max(CASE WHEN length(ultima_actualizacion) > 0 THEN length(ultima_actualizacion) END) AS c4 FROM r)
SELECT 'Título' AS header, CAST(least(greatest(35, 6, coalesce(c0, 0)) + 2, 60) AS INTEGER) AS width FROM m
UNION ALL SELECT 'Precio (£)', CAST(least(greatest(12, 10, coalesce(c1, 0)) + 2, 60) AS INTEGER) FROM m
UNION ALL SELECT 'Rating', CAST(least(greatest(8, 6, coalesce(c2, 0)) + 2, 60) AS INTEGER) FROM m
UNION ALL SELECT 'Disponibilidad', CAST(least(greatest(15, 14, coalesce(c3, 0)) + 2, 60) AS INTEGER) FROM m
UNION ALL SELECT 'Última actualización', CAST(least(greatest(20, 20, coalesce(c4, 0)) + 2, 60) AS INTEGER) FROM m
