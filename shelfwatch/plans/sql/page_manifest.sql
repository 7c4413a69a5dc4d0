-- Pages each request asks for, capped at fifty.
SELECT request_id, CAST(n AS INTEGER) AS page_no, replace(url_template, '{n}', CAST(n AS VARCHAR)) AS url
FROM crawl_requests, range(1, least(pages_requested, 50) + 1) t(n) WHERE pages_requested >= 1
