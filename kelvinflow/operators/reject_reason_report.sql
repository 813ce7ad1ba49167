-- Every landed row accounted for: loaded, or the first reason it was not.
WITH bad AS (SELECT DISTINCT file_path FROM landed_rows WHERE extra IS NOT NULL),
listed_names AS (SELECT DISTINCT city FROM locations WHERE listed),
reasons AS (
  SELECT CASE WHEN NOT p.in_place THEN 'skipped_path'
              WHEN p.file_path IN (SELECT file_path FROM bad) THEN 'unreadable_file'
              WHEN r.rn > 1 THEN 'duplicate_key'
              WHEN r."timestamp" IS NULL OR r.city IS NULL OR r.temperature IS NULL OR isnan(r.temperature)
                THEN 'missing_field'
              WHEN r.type IS NULL OR (r.city IN (SELECT city FROM listed_names)
                                      AND r.type NOT IN ('weather_current', 'weather_forecast')) THEN 'constraint'
              ELSE 'loaded' END AS reason
  FROM parsed_all p LEFT JOIN ranked r ON p.file_path = r.file_path AND p.line_no = r.line_no
)
SELECT reason, count(*) AS n FROM reasons GROUP BY 1
