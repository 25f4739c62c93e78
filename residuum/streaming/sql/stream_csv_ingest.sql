SELECT file_name, count(*) FILTER (NOT skipped AND fits) AS num_accepted,
       count(*) FILTER (NOT skipped AND NOT fits) AS num_rejected,
       count(*) FILTER (skipped) AS num_skipped,
       min(sold_on) FILTER (NOT skipped AND fits) AS first_day,
       max(sold_on) FILTER (NOT skipped AND fits) AS last_day
FROM ({checked_lines})
GROUP BY file_name
