SELECT
    zip_code_prefix, count(*) AS point_count, median(north) AS latitude, median(east) AS longitude
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation
) AS points(zip_code_prefix, north, east)
WHERE zip_code_prefix IS NOT NULL AND abs(north) <= 90 AND abs(east) <= 180
GROUP BY zip_code_prefix
