-- Every housing row once, with a clean dwelling type.
SELECT DISTINCT * REPLACE (upper(trim(dwelling_type, ' ')) AS dwelling_type) FROM housing
