SELECT download_id FROM price_feed WHERE product IS NULL OR valid_from IS NULL OR valid_to IS NULL
