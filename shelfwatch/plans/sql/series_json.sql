-- Chart series as JSON arrays.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store)
SELECT book_id,
       CAST(to_json(list(strftime(observed_at, '%Y-%m-%d %H:%M') ORDER BY observed_at, entry_id)) AS VARCHAR) AS labels_json,
       CAST(to_json(list(CAST(printf('%.2f', price) AS DOUBLE) ORDER BY observed_at, entry_id)) AS VARCHAR) AS prices_json
FROM h GROUP BY book_id
