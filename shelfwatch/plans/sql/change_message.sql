-- Run-log line per current price change.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), t2 AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY observed_at DESC, entry_id DESC) AS rn FROM h), pairs AS (SELECT book_id, max(CASE WHEN rn = 1 THEN price END) AS new_price, max(CASE WHEN rn = 2 THEN price END) AS previous_price, count(*) AS n FROM t2 WHERE rn <= 2 GROUP BY book_id), chg AS (SELECT p.book_id, b.title, p.previous_price, p.new_price, p.new_price - p.previous_price AS difference FROM pairs p JOIN book_store b ON b.book_id = p.book_id WHERE p.n = 2 AND p.new_price <> p.previous_price)
SELECT book_id, '[' || CAST(book_id AS VARCHAR) || '] ' || substr(title, 1, 45) || ': £' || printf('%.2f', previous_price)
       || ' → £' || printf('%.2f', new_price) || ' (' || CASE WHEN difference > 0 THEN '+' ELSE '' END || printf('%.2f', difference) || ')' AS message
FROM chg
