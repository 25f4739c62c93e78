SELECT id,
       (COLUMNS(* EXCLUDE id) - min(COLUMNS(* EXCLUDE id)) OVER ())
       / coalesce(nullif(
           max(COLUMNS(* EXCLUDE id)) OVER () - min(COLUMNS(* EXCLUDE id)) OVER (), 0), 1)
           AS "\0_scaled",
       COLUMNS(* EXCLUDE id) AS "\0_restored"
FROM (SELECT id, latitude, longitude, calculatedfinishedsquarefeet AS area FROM ({roll}))
