-- Rows in stock that follow a row out of stock, with the start of the series of out-of-stock rows before them.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL),
h AS (
  SELECT b.title, CAST(p.observed_at AS TIMESTAMPTZ) AS observed_at, false AS from_feed, p.entry_id AS seq, p.price, p.availability
  FROM price_store p JOIN book_store b ON b.book_id = p.book_id
  UNION ALL SELECT title, observed_at, true, seq, price, availability
  FROM book_snapshots s WHERE length(title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)),
k AS (SELECT *, lower(availability) LIKE '%out of stock%' AS is_out FROM h WHERE lower(availability) LIKE '%stock%'),
n AS (SELECT *, row_number() OVER w AS i, lag(is_out) OVER w AS was_out FROM k WINDOW w AS (PARTITION BY title ORDER BY observed_at, from_feed, seq))
SELECT a.title, a.observed_at AS restocked_at,
       (SELECT min(o.observed_at) FROM n o WHERE o.title = a.title AND o.is_out AND o.i < a.i
          AND o.i > coalesce((SELECT max(s.i) FROM n s WHERE s.title = a.title AND NOT s.is_out AND s.i < a.i), 0)) AS out_since,
       a.price
FROM n a WHERE NOT a.is_out AND a.was_out
