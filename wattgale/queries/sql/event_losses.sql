-- uses: storm_losses, flood_losses
SELECT event_id, name,
       (SELECT coalesce(sum(loss), 0) FROM storm_losses WHERE day BETWEEN start_day AND end_day) AS storm_index,
       (SELECT coalesce(sum(warnings), 0)::BIGINT FROM flood_losses WHERE day BETWEEN start_day AND end_day)
           AS flood_units,
       (SELECT count(DISTINCT day) FROM storm_losses WHERE day BETWEEN start_day AND end_day) AS storm_days,
       (SELECT count(DISTINCT day) FROM flood_losses WHERE day BETWEEN start_day AND end_day) AS flood_days
FROM loss_events
