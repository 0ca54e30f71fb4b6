SELECT t.msg_partition AS transfer_partition, t.msg_offset AS transfer_offset,
    c.msg_partition AS cash_out_partition, c.msg_offset AS cash_out_offset,
    t.text['nameDest'] AS account, t.transaction_amount AS amount,
    (epoch_us(c.sent_at) - epoch_us(t.sent_at)) / 1e6 AS delay_s
FROM read_messages AS t
JOIN read_messages AS c ON c.text['nameOrig'] = t.text['nameDest'] AND c.transaction_amount = t.transaction_amount
WHERE t.text['type'] = 'TRANSFER' AND c.text['type'] = 'CASH_OUT'
    AND account <> '' AND amount > 0 AND delay_s BETWEEN 0 AND 6 * 3600
