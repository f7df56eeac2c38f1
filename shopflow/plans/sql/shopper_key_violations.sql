-- Customer ids held by two or more shoppers rows.
SELECT customer_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT full_name, birth_date, registered_date, updated_at FROM shoppers x
    WHERE x.customer_id = s.customer_id)) AS versions
FROM shoppers s GROUP BY customer_id HAVING count(*) >= 2
