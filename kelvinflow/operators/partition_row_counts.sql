-- Stored rows per curated partition label.
SELECT CASE WHEN listed THEN 'weather_data_' || lower(city) || '_' || split_part(type, '_', 2)
            ELSE 'weather_data_other' END AS label,
       count(*) AS n
FROM observations GROUP BY 1
