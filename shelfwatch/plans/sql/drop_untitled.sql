-- Feed rows with a usable title.
SELECT observed_at, seq, title, price FROM book_snapshots WHERE length(title) > 0
