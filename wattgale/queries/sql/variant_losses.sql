-- uses: damaging_gusts, flood_losses
WITH fitted AS (SELECT * FROM loss_events WHERE fits = 'storm' AND isfinite(wind_claims)),
variants AS (
    SELECT unnest(['base', 'power_2', 'power_4', 'tail_5', 'tail_20', 'tail_none']) AS variant,
           NULL::BIGINT AS event_id, unnest([3, 2, 4, 3, 3, 3]) AS power
    UNION ALL SELECT 'event_only', event_id, 3 FROM fitted),
storms AS (
    SELECT variant, event_id, day, sum(properties * pow(gust_ms / threshold - 1, power)) AS loss
    FROM variants, damaging_gusts JOIN grid_regions USING (region_id) WHERE threshold > 0 GROUP BY ALL),
sums AS (
    SELECT variant AS name, event_id AS only_event,
           (SELECT sum(wind_claims) FROM fitted f WHERE coalesce(f.event_id = s.event_id, true)) AS claims,
           sum(loss * (SELECT count(*) FROM fitted f
                       WHERE coalesce(f.event_id = s.event_id, true) AND day BETWEEN start_day AND end_day)) AS hit,
           sum(if(year(day) = 2023, loss, 0)) AS in_year, sum(if(year(day) BETWEEN 1979 AND 2025, loss, 0)) AS recorded
    FROM storms s GROUP BY variant, event_id),
floods AS (
    SELECT sum(if(year(day) = 2023, loss, 0)) AS warned_in_year,
           sum(if(year(day) BETWEEN 2006 AND 2025 AND properties IS NOT NULL, loss, 0)) AS warned
    FROM flood_losses JOIN grid_regions USING (region_id))
SELECT variant, event_id, claims / nullif(hit, 0) AS storm_scale,
       (863e6 - greatest(storm_scale, 0) * in_year) / nullif(warned_in_year, 0) AS flood_scale,
       greatest(storm_scale, 0) * recorded / 47 + greatest(flood_scale, 0) * warned / 20 AS eal
FROM variants CROSS JOIN floods
LEFT JOIN sums ON name = variant AND only_event IS NOT DISTINCT FROM event_id
