-- Pearson correlation of wind and pressure per place; null for fewer than 2 pairs or no variance.
SELECT city, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(wind) > 0 AND var_pop(pressure) > 0 THEN corr(wind, pressure) END AS corr
FROM observations
WHERE type = 'weather_current' AND wind IS NOT NULL AND pressure IS NOT NULL
GROUP BY 1
