-- Usable landed cards typed into observations.
SELECT request_id, page_no, card_pos, coalesce(title_attr, anchor_text) AS title, CASE WHEN regexp_full_match(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*') AND regexp_matches(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS price,
       coalesce(availability_text, 'Unknown') AS availability, CAST(coalesce(list_filter(list_transform(rating_classes, lambda c: CASE c WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 ELSE 0 END), lambda x: x > 0)[1], 0) AS INTEGER) AS rating, CASE WHEN length(href) > 0 THEN 'https://books.example.test/catalogue/' || replace(href, '../', '') ELSE 'N/D' END AS link
FROM listing_cards WHERE anchor_text IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*') AND regexp_matches(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) END) IS NOT NULL
