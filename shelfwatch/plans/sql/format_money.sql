-- Feed prices as pound text.
SELECT observed_at, seq, CASE WHEN price IS NULL THEN 'N/D' ELSE '£' || printf('%.2f', price) END AS money FROM book_snapshots
