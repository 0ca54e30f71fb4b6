-- The files that have a header, and the fields that their feed requires.
SELECT file_name, cells AS header,
    CASE feed
        WHEN 'card' THEN ['Time'] || ['V' || n FOR n IN range(1, 29)] || ['Amount', 'Class']
        WHEN 'bank' THEN ['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig', 'nameDest',
            'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud']
    END AS fields,
    coalesce(list_has_all(header, fields), false) AS is_complete
FROM split_lines
WHERE line_no = 1
