-- Digits and dots of the price text read as a number.
SELECT request_id, page_no, card_pos, CASE WHEN regexp_full_match(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]*\.?[0-9]*') AND regexp_matches(regexp_replace(price_text, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS price FROM listing_cards
