SELECT * EXCLUDE (median_gmv_per_month, median_trans_per_month, months_transacting),
    struct_pack(median_gmv_per_month, median_trans_per_month, months_transacting)
        AS calculated_fields
FROM ${customer_table}
