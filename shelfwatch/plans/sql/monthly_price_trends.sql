-- Prices of each title by calendar month, and the average of its last month with rows.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL),
h AS (
  SELECT b.title, CAST(p.observed_at AS TIMESTAMPTZ) AS observed_at, false AS from_feed, p.entry_id AS seq, p.price, p.availability
  FROM price_store p JOIN book_store b ON b.book_id = p.book_id
  UNION ALL SELECT title, observed_at, true, seq, price, availability
  FROM book_snapshots s WHERE length(title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)),
m AS (SELECT title, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS snapshots, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price FROM h GROUP BY ALL)
SELECT *, (SELECT max_by(e.avg_price, e.month) FROM m e WHERE e.title = m.title AND e.month < m.month) AS previous_avg FROM m
