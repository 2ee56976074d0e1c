WITH requests AS (
    SELECT DISTINCT seq, username, password_hash, display_name, bio, verified,
           if('badge' IN column_list, badge, 'Vanilla Latte') AS badge,
           if('pfp' IN column_list, pfp, 'xyz.jpg') AS pfp,
           if('status' IN column_list, status, 'Active') AS status
    FROM row_writes
    WHERE kind = 'signup'
), checked AS (
    SELECT *, left(username, 24) AS name, CASE
        WHEN badge NOT IN ('The Architect', 'Side Quest Hero', 'All or Nothing', 'Vanilla Latte',
                           'Overthinker', 'Pixel Perfect', 'Void Cat', 'Invisible', 'Eclipse')
          OR status NOT IN ('Active', 'Moon Walking', 'Sensory Overload', 'Electric')
            THEN 'invalid_enum'
        WHEN length(rtrim(username, ' ')) > 24 OR length(rtrim(display_name, ' ')) > 24
          OR length(rtrim(password_hash, ' ')) > 512 OR length(rtrim(pfp, ' ')) > 255
          OR length(rtrim(bio, ' ')) > 500 THEN 'too_long'
        WHEN username IS NULL OR password_hash IS NULL OR verified IS NULL THEN 'not_null'
    END AS fault
    FROM requests
), judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN name IN (SELECT username FROM users)
          OR seq > min(seq) OVER (PARTITION BY name, fault) THEN 'duplicate_key'
    END AS reason
    FROM checked
), stored AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id,
           name AS username, left(display_name, 24) AS display_name, badge, left(pfp, 255) AS pfp,
           status, verified
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason, stored.* EXCLUDE (seq)
FROM judged LEFT JOIN stored USING (seq)
