SELECT id, split,
       (COLUMNS(* EXCLUDE (id, split))
           - avg(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ())
       / coalesce(nullif(
           stddev_pop(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER (), 0), 1)
FROM (SELECT id, split, sq_footage, bedrooms, bathrooms, latitude, longitude
      FROM ({exploration_splits}))
