SELECT DISTINCT * FROM shots WHERE team IS NOT NULL AND NOT isnan(xg) AND xg BETWEEN 0 AND 1
