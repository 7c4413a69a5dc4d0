-- Longest series of a title's rows with equal price and availability.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL),
h AS (
  SELECT b.title, CAST(p.observed_at AS TIMESTAMPTZ) AS observed_at, false AS from_feed, p.entry_id AS seq, p.price, p.availability
  FROM price_store p JOIN book_store b ON b.book_id = p.book_id
  UNION ALL SELECT title, observed_at, true, seq, price, availability
  FROM book_snapshots s WHERE length(title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)),
b AS (SELECT *, row_number() OVER w AS i, lag(price) OVER w IS DISTINCT FROM price OR lag(availability) OVER w IS DISTINCT FROM availability OR row_number() OVER w = 1 AS begins
      FROM h WINDOW w AS (PARTITION BY title ORDER BY observed_at, from_feed, seq)),
p AS (SELECT *, sum(begins::INT) OVER (PARTITION BY title ORDER BY i) AS period FROM b),
g AS (SELECT title, period::BIGINT AS period, any_value(price) AS price, any_value(availability) AS availability, min(observed_at) AS valid_from, max(observed_at) AS last_seen, count(*) AS snapshots FROM p GROUP BY title, period)
SELECT title, period, price, availability, valid_from, last_seen, lead(valid_from) OVER (PARTITION BY title ORDER BY period) AS valid_until, snapshots FROM g
