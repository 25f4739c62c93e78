-- Each column whose name ends in "_bin", turned into its bin among 50 over the column's range.
CASE WHEN COLUMNS('_bin$') IS NOT NULL THEN
    least(coalesce(floor(50 * (COLUMNS('_bin$') - min(COLUMNS('_bin$')) OVER ())
        / nullif(max(COLUMNS('_bin$')) OVER () - min(COLUMNS('_bin$')) OVER (), 0)), 0), 49)::INT
END
