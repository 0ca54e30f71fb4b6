-- One row per finite value of the card feed.
SELECT *
FROM (
    UNPIVOT (SELECT * REPLACE (is_fraud::DOUBLE AS is_fraud), is_fraud AS label FROM card_feed)
    ON COLUMNS(* EXCLUDE (record_id, elapsed_s, label)) INTO NAME feature VALUE x
)
WHERE isfinite(x)
