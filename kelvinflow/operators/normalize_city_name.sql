-- Every distinct raw place spelling, its normalised name and its row count.
SELECT raw_city AS raw, any_value(city) AS city, count(*) AS n FROM parsed_all WHERE raw_city IS NOT NULL GROUP BY 1
