-- The numeric columns of the card feed, in order.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS position
FROM (SELECT ['v' || n FOR n IN range(1, 29)] || ['amount', 'is_fraud'] AS names)
