-- Cards with an anchor and a parseable price.
SELECT request_id, page_no, card_pos, price_text FROM listing_cards WHERE anchor_text IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*') AND regexp_matches(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) END) IS NOT NULL
