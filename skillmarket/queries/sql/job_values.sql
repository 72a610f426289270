-- The enclosing clean posting's values in the warehouse's types.
SELECT struct_pack(
    location,
    salary_min := try_cast(salary_min::VARCHAR AS DECIMAL(18, 2))::DOUBLE,
    salary_max := try_cast(salary_max::VARCHAR AS DECIMAL(18, 2))::DOUBLE,
    has_salary_data,
    salary_is_predicted := try_cast(regexp_extract(salary_is_predicted, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) <> 0,
    created_date := ${posting_date},
    category
)
