SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, distinct_count = count(value) AS is_unique,
       min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
       min(number) AS min_value, max(number) AS max_value,
       any_value(rough_mean) + favg(number - rough_mean) AS mean_value,
       median(number) AS median_value,
       sqrt(fsum((number - rough_mean) ^ 2) / nullif(count(number) - 1, 0)) AS stddev_value,
       bool_and(number = floor(number)) AS is_integer,
       distinct_count < 20 OR 100 * distinct_count < row_count AS is_fixed_set
FROM (SELECT *, favg(number) OVER (PARTITION BY column_name) AS rough_mean FROM {{event_cells}})
GROUP BY column_name
