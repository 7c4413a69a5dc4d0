-- Minute label, day label and file-name stamp of every stored snapshot time.
SELECT entry_id,
       strftime(CAST(observed_at AS TIMESTAMPTZ), '%Y-%m-%d %H:%M') AS minute_label,
       strftime(CAST(observed_at AS TIMESTAMPTZ), '%Y-%m-%d') AS day_label,
       strftime(CAST(observed_at AS TIMESTAMPTZ), '%Y%m%d_%H%M%S') AS file_stamp
FROM price_store
