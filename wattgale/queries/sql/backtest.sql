-- uses: calibrated_losses
SELECT event_id, name, role, claims, coalesce(sum(loss) FILTER (WHERE peril = 'storm'), 0) AS model_storm,
       coalesce(sum(loss) FILTER (WHERE peril = 'flood'), 0) AS model_flood, model_storm + model_flood AS model,
       round_even(round(100 * model / nullif(claims, 0), 7), 0) / 100 AS ratio,
       CASE WHEN ratio BETWEEN 0.75 AND 1.33 THEN 'good' WHEN ratio BETWEEN 0.5 AND 2 THEN 'off'
            WHEN ratio IS NOT NULL THEN 'bad' END AS verdict
FROM loss_events LEFT JOIN calibrated_losses ON day BETWEEN start_day AND end_day
GROUP BY event_id, name, role, claims
