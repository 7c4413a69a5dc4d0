-- Absolute link under the catalogue prefix, or N/D.
SELECT request_id, page_no, card_pos, CASE WHEN length(href) > 0 THEN 'https://books.example.test/catalogue/' || replace(href, '../', '') ELSE 'N/D' END AS link FROM listing_cards
