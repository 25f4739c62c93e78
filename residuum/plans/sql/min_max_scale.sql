SELECT id, split,
       (COLUMNS(* EXCLUDE (id, split))
           - min(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ())
       / coalesce(nullif(max(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ()
           - min(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER (), 0), 1)
FROM (SELECT * EXCLUDE (transactiondate, heatingorsystemdesc, propertylandusedesc, county,
                        sq_footage_bins, month_bins)
      FROM ({exploration_splits}))
