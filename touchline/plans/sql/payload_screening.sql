-- Accepted or rejected (HTML error page) per landed file; odd content types warn.
SELECT file_path, landed_at,
       (lower(split_part(body, chr(10), 1)) LIKE '%<html%' OR lower(split_part(body, chr(10), 1)) LIKE '%<!%') AS rejected,
       coalesce(trim(lower(split_part(content_type, ';', 1))) NOT IN ('text/csv', 'text/plain'), true) AS type_warning
FROM landed_files
