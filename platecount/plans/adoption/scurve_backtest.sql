SELECT * FROM {backtest_lines} WHERE country <> 'world'
