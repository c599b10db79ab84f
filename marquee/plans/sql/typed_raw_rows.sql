SELECT *,
    CASE WHEN regexp_full_match(revenue, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(revenue AS DECIMAL(18, 2)) END AS revenue_value,
    CASE WHEN regexp_full_match(theaters, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(TRY_CAST(theaters AS DECIMAL(18, 0)) AS INTEGER) END AS theaters_value
FROM raw_revenues
