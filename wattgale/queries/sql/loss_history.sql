-- uses: annual_losses
SELECT year, sum(loss) FILTER (WHERE peril = 'storm') AS storm, sum(loss) FILTER (WHERE peril = 'flood') AS flood,
       storm + coalesce(flood, 0) AS total, row_number() OVER (ORDER BY round(total) DESC, year DESC) = 1 AS is_worst
FROM annual_losses
GROUP BY year
