-- uses: quality_gate, latest_downloads, fact_times, export_marts, target_pace
SELECT g.grid_id, (SELECT count(*) FROM latest_downloads w WHERE w.grid_id = g.grid_id) AS windows,
       (SELECT count(*) FROM fact_times f WHERE f.grid_id = g.grid_id) AS fact_rows,
       blocking_failed, warnings, may_export AS exported,
       if(may_export, (SELECT sum(records) FROM export_marts e WHERE e.grid_id = g.grid_id),
          0)::BIGINT AS exported_records,
       clean_l12m, projected_pct
FROM quality_gate g LEFT JOIN target_pace p ON p.grid_id = g.grid_id AND may_export
