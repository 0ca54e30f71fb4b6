-- The transfers between two different accounts.
SELECT * REPLACE (step::BIGINT AS step)
FROM finite_bank
WHERE pay_type = 'TRANSFER' AND name_orig <> '' AND name_dest <> '' AND name_orig <> name_dest
