-- uses: melt_capacity, capacity_documents
WITH exact AS (
    SELECT * REPLACE (mw::VARCHAR::DECIMAL(28, 10) AS mw), max(edition) OVER (PARTITION BY grid_id) AS newest
    FROM melt_capacity),
built AS (SELECT grid_id, technology, edition, scenario, sum(mw) AS mw FROM exact WHERE year = edition - 1
          GROUP BY ALL),
needed AS (
    SELECT grid_id, record ->> 'Technology' AS technology,
           try_cast(CASE WHEN list_contains(json_keys(record), 'Installed_Capacity_in_MW')
                         THEN record ->> 'Installed_Capacity_in_MW'
                         ELSE record ->> '$."Installed Capacity (MW)"' END AS DECIMAL(28, 10)) AS mw
    FROM (SELECT grid_id, unnest(document -> '$.adequacy[*]') AS record FROM capacity_documents)
    WHERE (record ->> '$."Future Year"') = '2030/31')
SELECT grid_id, technology, edition - 1 AS year, 'actual' AS basis, 'Edition ' || edition AS source_name,
       round(max(mw))::BIGINT AS capacity_mw
FROM built WHERE mw > 0 GROUP BY grid_id, technology, edition
UNION ALL
SELECT grid_id, technology, 2030, 'outlook', 'Edition ' || edition || ' ' || min(scenario), round(sum(mw))::BIGINT
FROM exact WHERE edition = newest AND year = 2030 AND starts_with(scenario, 'Ten Year')
GROUP BY grid_id, technology, edition
UNION ALL
SELECT grid_id, technology, 2030, 'target', 'Target portfolio', round(sum(mw))::BIGINT
FROM needed WHERE mw IS NOT NULL AND technology IN ('Offshore wind', 'Onshore wind', 'Solar', 'Batteries')
GROUP BY grid_id, technology
