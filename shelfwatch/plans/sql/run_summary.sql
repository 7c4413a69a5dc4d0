-- Per run: extracted, saved, and changes standing after folding the runs up to it (brute force).
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL), saved AS (SELECT * FROM book_snapshots s WHERE length(s.title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)), runs AS (
  SELECT observed_at, count(*) AS extracted,
         CASE WHEN count(*) FILTER (WHERE length(title) > 0 AND price IS NULL) > 0 THEN 0 ELSE count(*) FILTER (WHERE length(title) > 0) END AS saved
  FROM book_snapshots GROUP BY observed_at),
ranked AS (
  SELECT r.observed_at AS run, s.title, s.price,
         row_number() OVER (PARTITION BY r.observed_at, s.title ORDER BY s.observed_at DESC, s.seq DESC) AS rn
  FROM runs r JOIN saved s ON s.observed_at <= r.observed_at),
pairs AS (
  SELECT run, title, max(CASE WHEN rn = 1 THEN price END) AS p1, max(CASE WHEN rn = 2 THEN price END) AS p2
  FROM ranked WHERE rn <= 2 GROUP BY run, title)
SELECT r.observed_at, r.extracted, r.saved,
       (SELECT count(*) FROM pairs p WHERE p.run = r.observed_at AND p.p2 IS NOT NULL AND p.p1 <> p.p2) AS changes
FROM runs r
