-- uses: regional_records
WITH pairs AS (
    SELECT grid_id, window_start, ids[1] AS download_id, ids[2] AS previous_id
    FROM (SELECT grid_id, window_start, list(download_id ORDER BY fetched_at DESC, download_id DESC) AS ids
          FROM downloads WHERE source = 'regional' GROUP BY ALL HAVING count(*) > 1)),
readings AS (
    SELECT download_id, period_start_utc, region_id, max(intensity.forecast) AS value, max(intensity.index) AS label
    FROM regional_records GROUP BY ALL),
older AS (SELECT r.* REPLACE (p.download_id AS download_id)
          FROM pairs p JOIN readings r ON r.download_id = p.previous_id),
outcomes AS (
    SELECT download_id,
           CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed'
                WHEN n.value <> o.value OR n.label IS DISTINCT
                FROM o.label THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM readings n FULL JOIN older o USING (download_id, period_start_utc, region_id))
SELECT pairs.*, count(*) FILTER (WHERE outcome = 'added') AS added,
       count(*) FILTER (WHERE outcome = 'removed') AS removed,
       count(*) FILTER (WHERE outcome = 'changed') AS changed,
       count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged
FROM pairs LEFT JOIN outcomes USING (download_id)
GROUP BY ALL
