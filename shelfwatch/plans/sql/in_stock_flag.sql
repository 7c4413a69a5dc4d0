-- Dashboard stock badge: any availability text containing 'stock'.
SELECT entry_id, availability, coalesce(contains(lower(availability), 'stock'), false) AS in_stock FROM price_store
