-- Display widths of the history report columns.
WITH r AS (SELECT b.title AS titulo, CAST(printf('%.2f', p.price) AS DOUBLE) AS precio, p.availability AS disponibilidad, replace(substr(p.observed_at, 1, 16), 'T', ' ') AS fecha
           FROM price_store p JOIN book_store b ON b.book_id = p.book_id),
m AS (SELECT max(length(titulo)) AS c0, max(CASE WHEN precio <> 0 THEN length(CAST(precio AS VARCHAR)) END) AS c1, max(length(disponibilidad)) AS c2, max(length(fecha)) AS c3 FROM r)
SELECT 'Título' AS header, CAST(least(greatest(35, 6, coalesce(c0, 0)) + 2, 60) AS INTEGER) AS width FROM m
UNION ALL SELECT 'Precio (£)', CAST(least(greatest(12, 10, coalesce(c1, 0)) + 2, 60) AS INTEGER) FROM m
UNION ALL SELECT 'Disponibilidad', CAST(least(greatest(15, 14, coalesce(c2, 0)) + 2, 60) AS INTEGER) FROM m
UNION ALL SELECT 'Fecha (UTC)', CAST(least(greatest(20, 11, coalesce(c3, 0)) + 2, 60) AS INTEGER) FROM m
