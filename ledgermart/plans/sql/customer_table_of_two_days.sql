SELECT * EXCLUDE later REPLACE (
    days_since_last_activity + later AS days_since_last_activity,
    created_at + to_days(later) AS created_at,
    days_since_signup + later AS days_since_signup)
FROM (SELECT *, unnest([0, 1]) AS later FROM ${customer_table})
