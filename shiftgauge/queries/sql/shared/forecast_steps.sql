SELECT *, (SELECT max(full_date) FROM dated_facts) + step AS prediction_date
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS step FROM trends)
