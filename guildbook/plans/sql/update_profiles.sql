WITH edits AS (
    SELECT DISTINCT *, (
        'password_hash' IN column_list
            AND (password_hash IS NULL OR length(rtrim(password_hash, ' ')) > 512)
        OR 'verified' IN column_list AND verified IS NULL
        OR 'display_name' IN column_list AND length(rtrim(display_name, ' ')) > 24
        OR 'pfp' IN column_list AND length(rtrim(pfp, ' ')) > 255
        OR 'bio' IN column_list AND length(rtrim(bio, ' ')) > 500
        OR 'status' IN column_list
         AND status NOT IN ('Active', 'Moon Walking', 'Sensory Overload', 'Electric')
        OR 'badge' IN column_list
         AND badge NOT IN ('The Architect', 'Side Quest Hero', 'All or Nothing', 'Vanilla Latte',
                           'Overthinker', 'Pixel Perfect', 'Void Cat', 'Invisible', 'Eclipse')
    ) IS NOT TRUE AS ok
    FROM row_writes
    WHERE kind = 'edit_user'
)
SELECT u.id, u.username,
       coalesce(arg_max([left(e.display_name, 24)], seq)
           FILTER (ok AND 'display_name' IN column_list), [u.display_name])[1] AS display_name,
       coalesce(arg_max([e.badge], seq)
           FILTER (ok AND 'badge' IN column_list), [u.badge])[1] AS badge,
       coalesce(arg_max([left(e.pfp, 255)], seq)
           FILTER (ok AND 'pfp' IN column_list), [u.pfp])[1] AS pfp,
       coalesce(arg_max([left(e.bio, 500)], seq)
           FILTER (ok AND 'bio' IN column_list), [u.bio])[1] AS bio,
       coalesce(arg_max([e.status], seq)
           FILTER (ok AND 'status' IN column_list), [u.status])[1] AS status,
       coalesce(arg_max([e.verified], seq)
           FILTER (ok AND 'verified' IN column_list), [u.verified])[1] AS verified,
       count(*) FILTER (ok) AS n_accepted, count(*) FILTER (NOT ok) AS n_rejected
FROM users u
LEFT JOIN edits e ON e.user_id = u.id
GROUP BY u.id, u.username, u.display_name, u.badge, u.pfp, u.bio, u.status, u.verified
