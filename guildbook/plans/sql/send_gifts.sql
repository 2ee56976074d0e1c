WITH RECURSIVE prices(gift_type, price) AS (
    VALUES ('earplugs', 30), ('headphones', 150), ('dim lights', 30), ('fidget spinners', 50),
           ('weighted blanket', 250), ('fragrance', 300)
), accounts AS (
    SELECT user_id, count(*) AS n_rows, max(balance) AS balance FROM points_balance GROUP BY user_id
), calls AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS turn,
           user_id IN (SELECT id FROM users)
           AND (other_id IS NULL OR other_id IN (SELECT id FROM users)) AS known
    FROM (SELECT DISTINCT * FROM procedure_calls WHERE kind = 'gift')
    LEFT JOIN prices USING (gift_type)
), funds(user_id, turn, held) AS (
    SELECT user_id, 1::BIGINT, balance FROM accounts
    UNION ALL
    SELECT user_id, turn + 1, if(known AND held >= price, held - price, held)::DECIMAL(8, 2)
    FROM funds JOIN calls USING (user_id, turn)
), judged AS (
    SELECT seq, price, held, CASE
        WHEN gift_type IS NULL THEN 'no_such_gift'
        WHEN price IS NULL THEN 'invalid_enum'
        WHEN n_rows IS NULL THEN 'no_account'
        WHEN n_rows > 1 THEN 'ambiguous_account'
        WHEN held < price THEN 'insufficient_balance'
        WHEN NOT known THEN 'foreign_key'
    END AS reason
    FROM calls LEFT JOIN accounts USING (user_id) LEFT JOIN funds USING (user_id, turn)
), stored AS (
    SELECT seq, price::DECIMAL(7, 2) AS price, (held - price)::DECIMAL(8, 2) AS sender_balance
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason, stored.* EXCLUDE (seq)
FROM judged LEFT JOIN stored USING (seq)
