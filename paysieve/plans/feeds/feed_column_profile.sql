WITH columns AS (
    SELECT 'card_feed' AS table_name, column_name, (SELECT count(*) FROM card_feed) AS row_count
    FROM (DESCRIBE card_feed)
    UNION ALL
    SELECT 'bank_feed', column_name, (SELECT count(*) FROM bank_feed)
    FROM (DESCRIBE bank_feed)
), cells AS (
    SELECT *, if(column_name IN ('pay_type', 'name_orig', 'name_dest'), cell, NULL) AS text,
        coalesce(length(text), try_cast(cell AS DOUBLE)) AS x
    FROM (
        UNPIVOT (
            SELECT 'card_feed' AS table_name, COLUMNS(*)::VARCHAR FROM card_feed
            UNION ALL BY NAME
            SELECT 'bank_feed' AS table_name, COLUMNS(*)::VARCHAR FROM bank_feed
        ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
    )
)
SELECT table_name, column_name, row_count, row_count - count(x) AS null_count,
    count(*) FILTER (NOT isfinite(x)) AS non_finite_count,
    count(DISTINCT (text, x)) FILTER (isfinite(x)) AS distinct_count,
    min(x) FILTER (isfinite(x)) AS min_value,
    max(x) FILTER (isfinite(x)) AS max_value,
    avg(x) FILTER (isfinite(x)) AS mean_value
FROM columns LEFT JOIN cells USING (table_name, column_name)
WHERE column_name <> 'record_id'
GROUP BY table_name, column_name, row_count
