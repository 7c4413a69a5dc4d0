-- Size, mean price and extremes of the catalogue as it stood at the end of each day.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL),
h AS (
  SELECT b.title, CAST(p.observed_at AS TIMESTAMPTZ) AS observed_at, p.price FROM price_store p JOIN book_store b ON b.book_id = p.book_id
  UNION ALL SELECT title, observed_at, price FROM book_snapshots s WHERE length(title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)),
d AS (SELECT CAST(unnest(generate_series(min(CAST(observed_at AS DATE)), max(CAST(observed_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM h),
l AS (SELECT d.day, h.title, max(h.observed_at) AS observed_at FROM d JOIN h ON CAST(h.observed_at AS DATE) <= d.day GROUP BY ALL)
SELECT l.day, count(*) AS total, avg(h.price) AS avg_price, max(h.price) AS max_price, min(h.price) AS min_price
FROM l JOIN h ON h.title = l.title AND h.observed_at = l.observed_at GROUP BY l.day
