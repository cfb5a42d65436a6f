SELECT * FROM (SELECT *, 'all' AS "all" FROM baseline_residuals)
UNPIVOT (group_name FOR dimension IN ("all", city, genre))
