WITH factors AS (
    SELECT unnest(['fips', 'regionidcity', 'regionidzip', 'propertylandusetypeid', 'bedroomcnt'])
               AS factor
), observations AS (
    SELECT name AS factor, value AS level, logerror AS x
    FROM (UNPIVOT ({scored_sales})
          ON fips, regionidcity, regionidzip, propertylandusetypeid, bedroomcnt)
)
FROM ({one_way_anova})
