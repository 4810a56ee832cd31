SELECT * FROM {monthly_make_rank} QUALIFY reg_month = max(reg_month) OVER (PARTITION BY country)
