WITH requests AS (
    SELECT DISTINCT seq, server_name, display_name, description,
           if('banner' IN column_list, banner, 'server_banner.jpg') AS banner,
           if('icon' IN column_list, icon, 'server_icon.jpg') AS icon,
           if('security_level' IN column_list, security_level, 'Level 1') AS security_level
    FROM row_writes
    WHERE kind = 'new_server'
), checked AS (
    SELECT *, left(server_name, 24) AS name, CASE
        WHEN security_level NOT IN ('Level 1', 'Level 2') THEN 'invalid_enum'
        WHEN length(rtrim(server_name, ' ')) > 24 OR length(rtrim(display_name, ' ')) > 24
          OR length(rtrim(banner, ' ')) > 255 OR length(rtrim(icon, ' ')) > 255
          OR length(rtrim(description, ' ')) > 500 THEN 'too_long'
        WHEN server_name IS NULL OR display_name IS NULL THEN 'not_null'
    END AS fault
    FROM requests
), judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN name IN (SELECT server_name FROM servers)
          OR seq > min(seq) OVER (PARTITION BY name, fault) THEN 'duplicate_key'
    END AS reason
    FROM checked
), stored AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM servers) + row_number() OVER (ORDER BY seq) AS id,
           name AS server_name, left(display_name, 24) AS display_name, left(banner, 255) AS banner,
           left(icon, 255) AS icon, left(description, 500) AS description, security_level
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason, stored.* EXCLUDE (seq)
FROM judged LEFT JOIN stored USING (seq)
