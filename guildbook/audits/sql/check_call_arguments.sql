SELECT DISTINCT seq, kind, CASE
    WHEN kind IN ('open', 'transfer') THEN CASE
        WHEN amount IS NULL THEN 'not_null'
        WHEN abs(amount) >= 999999.995 THEN 'numeric_overflow'
        WHEN kind = 'transfer' AND amount < 0.005 THEN 'non_positive_amount'
        WHEN amount <> round(amount, 2) THEN 'rounded'
    END
    WHEN kind = 'gift' THEN CASE
        WHEN gift_type IS NULL THEN 'no_such_gift'
        WHEN gift_type NOT IN ('earplugs', 'headphones', 'dim lights', 'fidget spinners',
                               'weighted blanket', 'fragrance') THEN 'invalid_enum'
    END
    WHEN kind = 'friend' THEN CASE
        WHEN user_id = other_id THEN 'self_friend'
        WHEN user_id IS NULL OR other_id IS NULL THEN 'not_null'
    END
    WHEN kind <> 'delete' THEN 'unknown_kind'
END AS problem
FROM procedure_calls
WHERE problem IS NOT NULL
