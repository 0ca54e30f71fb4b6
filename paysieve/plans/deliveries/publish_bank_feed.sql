SELECT n['step']::INTEGER AS step, text['type'] AS pay_type, n['amount'] AS amount,
    text['nameOrig'] AS name_orig, n['oldbalanceOrg'] AS old_balance_orig, n['newbalanceOrig'] AS new_balance_orig,
    text['nameDest'] AS name_dest, n['oldbalanceDest'] AS old_balance_dest, n['newbalanceDest'] AS new_balance_dest,
    n['isFraud']::INTEGER AS is_fraud, n['isFlaggedFraud']::INTEGER AS is_flagged, data_source
FROM sound_lines
WHERE data_source = 'bank_sim'
