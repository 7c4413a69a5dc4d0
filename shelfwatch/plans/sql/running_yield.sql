-- Usable cards per page and their running total per request.
WITH p AS (SELECT request_id, page_no, count(*) FILTER (WHERE anchor_text IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*') AND regexp_matches(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS kept FROM listing_cards GROUP BY request_id, page_no)
SELECT request_id, page_no, kept, sum(kept) OVER (PARTITION BY request_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_kept FROM p
