-- uses: load_national_mix, load_generation
WITH output AS (
    SELECT grid_id, period_start_utc, date_key, fuel_id, sum(mw) AS own,
           sum(sum(mw)) OVER (PARTITION BY grid_id, period_start_utc) AS total
    FROM load_generation WHERE fuel_id <= 9 GROUP BY 1, 2, 3, 4),
metered AS (SELECT *, 100 * own::DOUBLE / total::DOUBLE AS metered FROM output WHERE total > 0),
reported AS (SELECT *, share_pct::DOUBLE AS reported FROM load_national_mix WHERE fuel_id <= 9)
SELECT grid_id, date_key // 10000 AS year, fuel_id, count(reported + metered) AS matched,
       count(reported) - matched AS only_reported, count(metered) - matched AS only_metered,
       avg(reported) FILTER (WHERE metered IS NOT NULL) AS reported_pct,
       avg(metered) FILTER (WHERE reported IS NOT NULL) AS metered_pct,
       avg(abs(reported - metered)) AS mean_gap, max(abs(reported - metered)) AS max_gap
FROM reported r FULL JOIN metered m USING (grid_id, period_start_utc, date_key, fuel_id)
GROUP BY ALL
