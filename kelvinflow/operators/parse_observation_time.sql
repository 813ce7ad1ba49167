-- Every landed row's raw time text and its parsed UTC timestamp.
SELECT file_path, line_no, raw_ts AS raw, "timestamp" AS ts FROM parsed_all
