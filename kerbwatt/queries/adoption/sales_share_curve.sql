-- uses: historic_sales_shares
WITH assumed AS (
    SELECT y::INT AS model_year,
        1 / (1 + exp((2026 + ($sales_shift) - y) / 2.5)) AS bev,
        1 / (1 + exp((2024 + ($sales_shift) - y) / 2.5)) AS plugin
    FROM generate_series(2024, 2070) years(y)
)
SELECT * FROM historic_sales_shares
UNION ALL
SELECT model_year, bev, plugin - bev, 1 - plugin FROM assumed
