-- Each payment as its sender and as its recipient see it.
SELECT *, 'sender' AS side, name_orig AS account, name_dest AS other,
    old_balance_orig AS old_balance, new_balance_orig AS new_balance
FROM finite_bank
UNION ALL
SELECT *, 'recipient', name_dest, name_orig, old_balance_dest, new_balance_dest
FROM finite_bank
