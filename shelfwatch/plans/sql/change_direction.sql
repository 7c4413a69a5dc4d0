-- Direction and size of each snapshot's move.
WITH h AS (SELECT entry_id, book_id, price, availability, CAST(observed_at AS TIMESTAMPTZ) AS observed_at, observed_at AS observed_text FROM price_store), d AS (SELECT entry_id, price - lag(price) OVER (PARTITION BY book_id ORDER BY observed_at, entry_id) AS delta FROM h)
SELECT entry_id,
       CASE WHEN delta IS NULL THEN 'primer registro' WHEN delta < 0 THEN '▼' WHEN delta > 0 THEN '▲' ELSE '—' END AS direction,
       CASE WHEN delta <> 0 THEN '£' || printf('%.2f', abs(delta)) END AS amount
FROM d
