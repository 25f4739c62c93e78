WITH home AS ({roll})
SELECT id,
       coalesce(lotsizesquarefeet, (SELECT median(lotsizesquarefeet) FROM home))
           AS lotsizesquarefeet,
       coalesce(buildingqualitytypeid, (SELECT median(buildingqualitytypeid) FROM home))
           AS buildingqualitytypeid,
       home.lotsizesquarefeet IS NULL AS lotsize_was_missing,
       home.buildingqualitytypeid IS NULL AS quality_was_missing
FROM home
