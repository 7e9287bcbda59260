-- uses: sales_share_curve
SELECT y::INT AS calendar_year, calendar_year - model_year AS age, curve.*
FROM sales_share_curve curve JOIN generate_series(2022, 2050) years(y) ON model_year <= y
