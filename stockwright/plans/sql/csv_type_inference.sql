WITH tallies AS (
  SELECT table_name, column_name, count(value) AS present_count,
         [count(${whole:value}), count(${id:value}), count(${dec7:value}),
          count(${iso:value}), count(${dmy:value}), count(${time:value})] AS fitting
  FROM (${export_columns})
  LEFT JOIN (SELECT * FROM (${export_cells}) WHERE value <> 'NULL') USING (table_name, column_name)
  GROUP BY ALL
),
judged AS (
  SELECT *, list_position([n > 0 AND n >= 0.95 * present_count FOR n IN fitting], true) AS winner
  FROM tallies
)
SELECT table_name, column_name, present_count,
       coalesce(['whole', 'id', 'dec7', 'iso', 'dmy', 'time'][winner], 'text') AS inferred_form,
       coalesce(fitting[winner], present_count) AS fitting_count
FROM judged
