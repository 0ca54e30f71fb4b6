SELECT feature, count(x) FILTER (is_early) AS early_count, count(x) FILTER (NOT is_early) AS later_count,
    avg(x) FILTER (is_early) AS early_mean, avg(x) FILTER (NOT is_early) AS later_mean,
    max(abs(early_share - later_share)) AS ks_distance
FROM card_columns
LEFT JOIN (
    SELECT *,
        count(*) FILTER (is_early) OVER up_to / nullif(count(*) FILTER (is_early) OVER whole, 0) AS early_share,
        count(*) FILTER (NOT is_early) OVER up_to / nullif(count(*) FILTER (NOT is_early) OVER whole, 0) AS later_share
    FROM (SELECT *, elapsed_s < 86400 AS is_early FROM card_values WHERE isfinite(elapsed_s))
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
) USING (feature)
WHERE feature <> 'is_fraud'
GROUP BY feature
