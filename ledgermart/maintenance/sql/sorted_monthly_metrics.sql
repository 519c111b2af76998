SELECT row_number() OVER (ORDER BY user_id NULLS FIRST) AS position, user_id,
    median_gmv_per_month, median_trans_per_month, months_transacting
FROM ${ledgermart.plans:user_ledger_metrics}
