-- uses: storm_losses, storm_calibration
SELECT (row_number() OVER (ORDER BY loss DESC, day))::INT AS position, *
FROM (SELECT day, sum(loss * storm_scale) AS loss, count(*) AS regions
      FROM storm_losses, storm_calibration WHERE storm_scale > 0 GROUP BY day)
QUALIFY position <= 5
