-- Ratings as five stars and as n/5.
SELECT book_id,
       CASE WHEN rating IS NOT NULL THEN repeat('★', rating) || repeat('☆', 5 - rating) END AS stars,
       CASE WHEN rating IS NOT NULL THEN CAST(rating AS VARCHAR) || '/5' END AS score
FROM book_store
