-- Availability text, or Unknown when the node is absent.
SELECT request_id, page_no, card_pos, coalesce(availability_text, 'Unknown') AS availability FROM listing_cards
