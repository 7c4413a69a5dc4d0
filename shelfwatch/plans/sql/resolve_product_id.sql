-- Stored book id of each titled feed row's exact title.
SELECT s.observed_at, s.seq, s.title, b.book_id FROM book_snapshots s LEFT JOIN book_store b ON b.title = s.title WHERE length(s.title) > 0
