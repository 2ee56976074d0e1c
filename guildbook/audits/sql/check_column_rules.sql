WITH cells AS (
    FROM (SELECT DISTINCT * REPLACE (verified::VARCHAR AS verified) FROM row_writes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        username, password_hash, display_name, badge, pfp, bio, status, verified,
        server_name, banner, icon, description, security_level, message, attachment
    ))
)
SELECT seq, column_name, kind, CASE
    WHEN length(rtrim(value, ' ')) > CASE
        WHEN column_name IN ('username', 'display_name', 'server_name') THEN 24
        WHEN column_name IN ('pfp', 'banner', 'icon', 'attachment') THEN 255
        WHEN column_name IN ('bio', 'description') THEN 500
        WHEN column_name = 'password_hash' THEN 512
        WHEN column_name = 'message' THEN 2000
    END THEN 'too_long'
    WHEN column_name = 'security_level' AND value NOT IN ('Level 1', 'Level 2')
      OR column_name = 'status'
         AND value NOT IN ('Active', 'Moon Walking', 'Sensory Overload', 'Electric')
      OR column_name = 'badge'
         AND value NOT IN ('The Architect', 'Side Quest Hero', 'All or Nothing', 'Vanilla Latte',
                           'Overthinker', 'Pixel Perfect', 'Void Cat', 'Invisible', 'Eclipse')
        THEN 'invalid_enum'
    WHEN value IS NULL AND list_contains(CASE
        WHEN kind = 'signup' THEN ['username', 'password_hash', 'verified']
        WHEN kind = 'new_server' THEN ['server_name', 'display_name']
        WHEN kind = 'join' THEN ['username', 'server_name']
        WHEN kind IN ('post', 'dm') THEN ['message']
        WHEN kind = 'edit_user' THEN list_intersect(column_list, ['password_hash', 'verified'])
        WHEN kind = 'edit_server' THEN list_intersect(column_list, ['display_name'])
        WHEN kind = 'edit_message' THEN list_intersect(column_list, ['message'])
    END, column_name) THEN 'not_null'
END AS reason
FROM cells
WHERE reason IS NOT NULL
