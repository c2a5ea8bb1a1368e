-- uses: load_gusts, gust_thresholds
SELECT * FROM load_gusts JOIN gust_thresholds USING (region_id) WHERE gust_ms > threshold
