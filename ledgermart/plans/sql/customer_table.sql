WITH ledger AS (SELECT * FROM ${user_ledger_metrics} WHERE no_of_credits > 0)
SELECT user_id, anchor.amount_of_credits, ledger.no_of_debits AS no_of_credits,
    ledger.amount_of_debits, ledger.no_of_debits, ledger.amount_of_total_transactions,
    ledger.no_of_transactions, profiles.* EXCLUDE user_id, first_devices.* EXCLUDE user_id,
    ledger.median_gmv_per_month, ledger.median_trans_per_month, ledger.months_transacting
FROM ledger AS anchor
LEFT JOIN ledger USING (user_id)
LEFT JOIN ${user_profile_metrics} AS profiles USING (user_id)
LEFT JOIN first_devices USING (user_id)
