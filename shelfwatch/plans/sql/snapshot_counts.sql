-- Snapshots per book and whether a trend can be drawn.
SELECT book_id, count(*) AS snapshots, count(*) > 1 AS trend_ready FROM price_store GROUP BY book_id
