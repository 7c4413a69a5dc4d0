-- Fetches with status 200 and a body.
SELECT request_id, page_no, fetched_at, url FROM catalog_pages WHERE status = 200 AND html IS NOT NULL
