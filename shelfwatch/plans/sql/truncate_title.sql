-- Titles cut for each place they are shown: with an ellipsis at 35, 50 and 60, plain at 40 and 45.
SELECT book_id,
       substr(title, 1, 35) || CASE WHEN length(title) > 35 THEN '…' ELSE '' END AS t35,
       substr(title, 1, 50) || CASE WHEN length(title) > 50 THEN '…' ELSE '' END AS t50,
       substr(title, 1, 60) || CASE WHEN length(title) > 60 THEN '…' ELSE '' END AS t60,
       substr(title, 1, 40) AS t40, substr(title, 1, 45) AS t45
FROM book_store
