-- Runs with a titled row lacking a price.
SELECT observed_at, count(*) AS rows, count(*) FILTER (WHERE length(title) > 0) AS titled_rows,
       count(*) FILTER (WHERE length(title) > 0 AND price IS NULL) AS null_price_rows
FROM book_snapshots GROUP BY observed_at HAVING count(*) FILTER (WHERE length(title) > 0 AND price IS NULL) > 0
