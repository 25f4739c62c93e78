WITH binned AS ({roll_numbers})
FROM ({right_closed_bins})
