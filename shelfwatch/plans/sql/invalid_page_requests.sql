-- Crawl requests that cannot run as asked: fewer than one page (error) or more than fifty (clamped).
SELECT request_id, pages_requested,
       CASE WHEN pages_requested < 1 THEN 'error' ELSE 'clamped' END AS severity,
       CASE WHEN pages_requested < 1 THEN 'fewer than one page requested'
            ELSE 'more than 50 pages requested; clamped' END AS message
FROM crawl_requests WHERE pages_requested < 1 OR pages_requested > 50
