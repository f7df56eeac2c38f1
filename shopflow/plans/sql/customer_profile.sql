-- Age at registration (year boundaries) and weekday of birth (Sunday = 1) per customer.
WITH s AS (SELECT * FROM shoppers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, full_name ASC NULLS LAST,
             birth_date ASC NULLS LAST, registered_date ASC NULLS LAST) = 1)
SELECT customer_id, CAST(year(registered_date) - year(birth_date) AS INTEGER) AS age,
       CAST(dayofweek(birth_date) + 1 AS INTEGER) AS birth_weekday
FROM s
