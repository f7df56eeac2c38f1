-- Latest version of each customer.
SELECT customer_id, full_name, birth_date, registered_date, updated_at FROM shoppers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
  full_name ASC NULLS LAST, birth_date ASC NULLS LAST, registered_date ASC NULLS LAST) = 1
