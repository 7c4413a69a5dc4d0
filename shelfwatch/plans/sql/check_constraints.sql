-- Violations of the store's five rules.
SELECT 'feed_null_price' AS rule, count(*) FILTER (WHERE length(title) > 0 AND price IS NULL) AS violations FROM book_snapshots
UNION ALL SELECT 'feed_null_time', count(*) FILTER (WHERE observed_at IS NULL) FROM book_snapshots
UNION ALL SELECT 'store_duplicate_title', count(*) - (SELECT count(*) FROM (SELECT DISTINCT title FROM book_store)) FROM book_store
UNION ALL SELECT 'store_orphan_history', count(*) FROM price_store p WHERE NOT EXISTS (SELECT 1 FROM book_store b WHERE b.book_id = p.book_id)
UNION ALL SELECT 'store_null_price', count(*) FILTER (WHERE price IS NULL) FROM price_store
