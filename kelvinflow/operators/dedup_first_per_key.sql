-- The winning landed line per observation key and the number of other lines with that key.
SELECT city, type, "timestamp", file_path, line_no, key_rows - 1 AS repeats FROM ranked WHERE rn = 1
