-- Current catalogue of stored history plus the saved feed rows.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL), saved AS (SELECT * FROM book_snapshots s WHERE length(s.title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)), h AS (
  SELECT b.title, p.price, p.availability, CAST(p.observed_at AS TIMESTAMPTZ) AS observed_at, false AS from_feed
  FROM price_store p JOIN book_store b ON b.book_id = p.book_id
  UNION ALL SELECT title, price, availability, observed_at, true FROM saved),
r AS (SELECT *, rank() OVER (PARTITION BY title ORDER BY observed_at DESC) AS rk FROM h),
ff AS (SELECT title, min(observed_at) AS f FROM saved GROUP BY title)
SELECT r.title, r.price AS current_price, r.availability, r.observed_at AS last_updated, r.from_feed,
       coalesce(CAST(b.first_seen AS TIMESTAMPTZ), ff.f) AS first_seen
FROM r LEFT JOIN book_store b ON b.title = r.title LEFT JOIN ff ON ff.title = r.title WHERE r.rk = 1
