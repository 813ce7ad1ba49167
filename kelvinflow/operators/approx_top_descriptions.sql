-- Descriptions making up at least five percent of observations that have one, with their counts.
SELECT description, count(*) AS approx_n FROM observations WHERE description IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.05 * (SELECT count(*) FROM observations WHERE description IS NOT NULL)
