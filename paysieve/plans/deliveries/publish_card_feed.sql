SELECT n['Time'] AS elapsed_s,
    n['V1'] AS v1, n['V2'] AS v2, n['V3'] AS v3, n['V4'] AS v4, n['V5'] AS v5, n['V6'] AS v6,
    n['V7'] AS v7, n['V8'] AS v8, n['V9'] AS v9, n['V10'] AS v10, n['V11'] AS v11, n['V12'] AS v12,
    n['V13'] AS v13, n['V14'] AS v14, n['V15'] AS v15, n['V16'] AS v16, n['V17'] AS v17, n['V18'] AS v18,
    n['V19'] AS v19, n['V20'] AS v20, n['V21'] AS v21, n['V22'] AS v22, n['V23'] AS v23, n['V24'] AS v24,
    n['V25'] AS v25, n['V26'] AS v26, n['V27'] AS v27, n['V28'] AS v28,
    n['Amount'] AS amount, n['Class']::INTEGER AS is_fraud, data_source
FROM sound_lines
WHERE data_source = 'kaggle_fraud'
