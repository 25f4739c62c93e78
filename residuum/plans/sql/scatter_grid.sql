WITH placed AS (
    SELECT county, month_bins, sq_footage_bins, {grid_bins}
    FROM (SELECT *, sq_footage AS area_bin, tax_value AS value_bin, logerror AS y_bin
          FROM ({training_homes}))
), charts AS (
    SELECT unnest(['sq_footage', 'tax_value', 'tax_value']) AS x_column,
           unnest(['month_bins', 'month_bins', 'sq_footage_bins']) AS facet_column,
           unnest([month_bins, month_bins, sq_footage_bins]) AS facet, county,
           unnest([area_bin, value_bin, value_bin]) AS x_bin, y_bin
    FROM placed
)
SELECT *, count(*) AS num_rows FROM charts WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
