WITH home AS MATERIALIZED ({roll}),
dense AS (
    SELECT name FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE id)) FROM home) ON COLUMNS(*))
    WHERE value >= round_even((SELECT 0.5::DOUBLE * count(*) FROM home), 0)
), tallies AS (
    SELECT id, count_if(value AND name IN (FROM dense))::INT AS num_values,
           (SELECT count(*) FROM dense)::INT AS num_columns
    FROM (UNPIVOT (SELECT id, COLUMNS(* EXCLUDE id) IS NOT NULL FROM home) ON COLUMNS(* EXCLUDE id))
    GROUP BY id
), masked AS (
    SELECT CASE WHEN list_contains(names, alias(COLUMNS(*))) THEN COLUMNS(*) END
    FROM (SELECT *, (SELECT list_append(list(name), 'id') FROM dense) AS names FROM home)
)
SELECT * EXCLUDE (names) FROM masked JOIN tallies USING (id)
WHERE num_values >= round_even(0.75::DOUBLE * num_columns, 0)
