['(0, 3]', '(3, 6]', '(6, 9]', '(9, 12]'][quarter(transactiondate)]
