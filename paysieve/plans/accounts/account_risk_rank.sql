WITH RECURSIVE shares AS (
    SELECT name_orig, name_dest, sum(amount) / sum(sum(amount)) OVER (PARTITION BY name_orig) AS share,
        count(*) FILTER (is_fraud = 1) > 0 AS has_fraud
    FROM bank_transfers
    WHERE amount > 0
    GROUP BY name_orig, name_dest
), accounts AS (
    SELECT account, is_seed, is_seed::INTEGER / count(*) FILTER (is_seed) OVER () AS seed_share
    FROM (
        SELECT account, bool_or(has_fraud) OR NOT bool_or(bool_or(has_fraud)) OVER () AS is_seed
        FROM (SELECT name_dest AS account, has_fraud FROM shares UNION ALL SELECT name_orig, false FROM shares)
        GROUP BY account
    )
), ranks (pass, account, is_seed, seed_share, risk) AS (
    SELECT 0, account, is_seed, seed_share, seed_share FROM accounts
    UNION ALL
    SELECT pass + 1, account, is_seed, seed_share,
        coalesce(received, 0) + seed_share * (1 - coalesce(sum(received) OVER (), 0))
    FROM ranks
    LEFT JOIN (
        SELECT name_dest, sum(0.85 * risk * share) AS received
        FROM ranks JOIN shares ON name_orig = account
        GROUP BY name_dest
    ) ON name_dest = account
    WHERE pass < 20
)
SELECT account, is_seed, risk FROM ranks WHERE pass = 20
