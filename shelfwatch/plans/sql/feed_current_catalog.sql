-- Each saved title's rows at its latest run, with first-sighting attributes.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL), saved AS (SELECT * FROM book_snapshots s WHERE length(s.title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)), firsts AS (SELECT title, arg_min({'link': link, 'rating': rating}, (observed_at, seq)).link AS link, arg_min({'link': link, 'rating': rating}, (observed_at, seq)).rating AS rating, min(observed_at) AS first_seen FROM saved GROUP BY title), r AS (SELECT *, rank() OVER (PARTITION BY title ORDER BY observed_at DESC) AS rk FROM saved)
SELECT r.title, r.seq, r.price AS current_price, r.availability, r.observed_at AS last_updated, f.link, f.rating, f.first_seen
FROM r JOIN firsts f ON f.title = r.title WHERE r.rk = 1
