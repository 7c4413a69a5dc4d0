-- First rating word among the star classes.
SELECT request_id, page_no, card_pos, CAST(coalesce(list_filter(list_transform(rating_classes, lambda c: CASE c WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 ELSE 0 END), lambda x: x > 0)[1], 0) AS INTEGER) AS rating FROM listing_cards
