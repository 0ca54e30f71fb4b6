SELECT feature_a, feature_b, count(a) AS pair_count,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM (
    SELECT feature AS feature_a, unnest(later) AS feature_b
    FROM (
        SELECT feature, list(feature) OVER (ORDER BY position ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
        FROM card_columns
    )
)
LEFT JOIN (
    SELECT one.feature AS feature_a, other.feature AS feature_b, one.x AS a, other.x AS b
    FROM card_values AS one JOIN card_values AS other USING (record_id)
) USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
