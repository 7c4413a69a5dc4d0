-- Title attribute when present, else anchor text.
SELECT request_id, page_no, card_pos, coalesce(title_attr, anchor_text) AS title FROM listing_cards
