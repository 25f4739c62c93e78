WITH errors AS MATERIALIZED (
    SELECT [name, value] AS box, logerror
    FROM (UNPIVOT (SELECT sq_footage_bins, month_bins, bedrooms::VARCHAR AS bedrooms, county,
                          logerror FROM ({training_homes}))
          ON COLUMNS(* EXCLUDE logerror))
)
SELECT box[1] AS grouped_by, box[2] AS label, * EXCLUDE (box) FROM ({box_plots})
