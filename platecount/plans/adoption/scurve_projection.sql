SELECT country, kind, reg_month, share FROM {backtest_lines} WHERE months_back = 0
