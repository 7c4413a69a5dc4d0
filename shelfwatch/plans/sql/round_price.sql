-- Prices rounded to two decimals on their exact binary value.
SELECT entry_id, price, CAST(printf('%.2f', price) AS DOUBLE) AS price_2dp FROM price_store
