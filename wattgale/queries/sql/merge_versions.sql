WITH dated AS (
    SELECT *, try_strptime(regexp_extract(available_from, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS day
    FROM tariff_products WHERE day IS NOT NULL),
known AS (SELECT grid_id, code, min(day) AS on_sale, false AS is_new FROM dated WHERE is_known GROUP BY grid_id, code)
SELECT * FROM known
UNION ALL
SELECT grid_id, code, min(day), true FROM dated ANTI JOIN known USING (grid_id, code)
WHERE starts_with(code, 'AGILE') AND NOT contains(code, 'OUTGOING') GROUP BY grid_id, code
