SELECT missing::INT AS num_cols_missing, 100 * missing / 35 AS percent_cols_missing,
       count(*) AS num_rows
FROM (SELECT count_if(value) AS missing
      FROM (UNPIVOT (SELECT id, COLUMNS(* EXCLUDE id) IS NULL FROM ({roll}))
            ON COLUMNS(* EXCLUDE id))
      GROUP BY id)
GROUP BY missing
