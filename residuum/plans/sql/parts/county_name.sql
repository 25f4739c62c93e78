CASE fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END
