-- The bank feed with finite amounts only.
SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM bank_feed
