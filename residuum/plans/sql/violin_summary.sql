WITH errors AS MATERIALIZED (SELECT bedroomcnt AS box, logerror FROM ({scored_sales}))
SELECT box AS bedroomcnt, * EXCLUDE (box) FROM ({box_plots})
