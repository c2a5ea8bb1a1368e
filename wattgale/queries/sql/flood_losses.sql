-- uses: stream_flood_losses
SELECT region_id, day, warnings, warnings::DOUBLE AS loss FROM stream_flood_losses
