-- Each saved title with the attributes of its earliest saved row.
WITH bad AS (SELECT DISTINCT observed_at FROM book_snapshots WHERE length(title) > 0 AND price IS NULL), saved AS (SELECT * FROM book_snapshots s WHERE length(s.title) > 0 AND s.observed_at NOT IN (SELECT observed_at FROM bad)), firsts AS (SELECT title, arg_min({'link': link, 'rating': rating}, (observed_at, seq)).link AS link, arg_min({'link': link, 'rating': rating}, (observed_at, seq)).rating AS rating, min(observed_at) AS first_seen FROM saved GROUP BY title)
SELECT title, link, rating, first_seen FROM firsts
