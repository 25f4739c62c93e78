SELECT name AS column_name, value, count(*) AS num_rows,
       rank() OVER (PARTITION BY name ORDER BY count(*) DESC) AS frequency_rank
FROM (UNPIVOT properties_2017 ON propertycountylandusecode, propertyzoningdesc)
GROUP BY name, value
