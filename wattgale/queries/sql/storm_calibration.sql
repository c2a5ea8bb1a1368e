-- uses: storm_losses
SELECT coalesce(sum(claimed), 0) AS wind_claims, coalesce(sum(modelled), 0) AS event_index,
       wind_claims / nullif(event_index, 0) AS storm_scale
FROM (SELECT wind_claims AS claimed, (SELECT sum(loss) FROM storm_losses
                                      WHERE day BETWEEN start_day AND end_day) AS modelled
      FROM loss_events WHERE fits = 'storm' AND isfinite(wind_claims))
