-- Cleaned readable landed rows as one batch, with the file and line of each kept row.
SELECT type, city, description, temperature, feels_like, humidity, wind, pressure, "timestamp", file_path, line_no
FROM cleaned
