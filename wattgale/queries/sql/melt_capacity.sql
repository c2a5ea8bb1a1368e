-- uses: capacity_documents
WITH editions AS (SELECT *, unnest(json_keys(document, '$.fes')) AS edition FROM capacity_documents),
records AS (SELECT grid_id, edition, unnest(document -> 'fes' -> edition -> '$[*]') AS record FROM editions),
cells AS (
    SELECT grid_id, try_cast(edition AS INT) AS edition,
           coalesce(nullif(record ->> 'Scenario', ''), nullif(record ->> 'Pathway', '')) AS scenario,
           CASE lower(trim(record ->> 'Type'))
                WHEN 'offshore wind' THEN 'Offshore wind' WHEN 'onshore wind' THEN 'Onshore wind'
                WHEN 'solar' THEN 'Solar' WHEN 'solar pv' THEN 'Solar'
                WHEN 'battery' THEN 'Batteries' END AS technology,
           unnest(json_keys(record)) AS heading, unnest(record ->> '$.*') AS cell
    FROM records WHERE (record ->> 'Variable') = 'Capacity (MW)')
SELECT grid_id, edition, scenario, technology, try_cast(heading AS INT) AS year,
       try_cast(replace(cell, ',', '') AS DOUBLE) AS mw
FROM cells
WHERE edition IS NOT NULL AND scenario IS NOT NULL AND technology IS NOT NULL
  AND regexp_full_match(heading, '[12]\d{3}') AND isfinite(mw)
