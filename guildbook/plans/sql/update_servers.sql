WITH edits AS (
    SELECT DISTINCT *, (
        'display_name' IN column_list
            AND (display_name IS NULL OR length(rtrim(display_name, ' ')) > 24)
        OR 'banner' IN column_list AND length(rtrim(banner, ' ')) > 255
        OR 'icon' IN column_list AND length(rtrim(icon, ' ')) > 255
        OR 'description' IN column_list AND length(rtrim(description, ' ')) > 500
        OR 'security_level' IN column_list AND security_level NOT IN ('Level 1', 'Level 2')
    ) IS NOT TRUE AS ok
    FROM row_writes
    WHERE kind = 'edit_server'
)
SELECT s.id, s.server_name,
       coalesce(arg_max([left(e.display_name, 24)], seq)
           FILTER (ok AND 'display_name' IN column_list), [s.display_name])[1] AS display_name,
       coalesce(arg_max([left(e.banner, 255)], seq)
           FILTER (ok AND 'banner' IN column_list), [s.banner])[1] AS banner,
       coalesce(arg_max([left(e.icon, 255)], seq)
           FILTER (ok AND 'icon' IN column_list), [s.icon])[1] AS icon,
       coalesce(arg_max([left(e.description, 500)], seq)
           FILTER (ok AND 'description' IN column_list), [s.description])[1] AS description,
       coalesce(arg_max([e.security_level], seq)
           FILTER (ok AND 'security_level' IN column_list), [s.security_level])[1]
           AS security_level,
       count(*) FILTER (ok) AS n_accepted, count(*) FILTER (NOT ok) AS n_rejected
FROM servers s
LEFT JOIN edits e ON e.server_id = s.id
GROUP BY s.id, s.server_name, s.display_name, s.banner, s.icon, s.description, s.security_level
