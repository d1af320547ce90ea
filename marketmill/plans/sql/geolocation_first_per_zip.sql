SELECT * EXCLUDE (line_no)
FROM geolocation_points
QUALIFY line_no = min(line_no) OVER (PARTITION BY geolocation_zip_code_prefix)
