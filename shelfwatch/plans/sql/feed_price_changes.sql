-- Titles whose two newest saved rows differ in price.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL), saved AS (SELECT * FROM book_snapshots s WHERE length(s.title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)), r AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY observed_at DESC, seq DESC) AS rn FROM saved),
p AS (SELECT title, max(CASE WHEN rn = 1 THEN price END) AS new_price, max(CASE WHEN rn = 2 THEN price END) AS previous_price, count(*) AS n FROM r WHERE rn <= 2 GROUP BY title)
SELECT title, previous_price, new_price, new_price - previous_price AS difference FROM p WHERE n = 2 AND new_price <> previous_price
