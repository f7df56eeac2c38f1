WITH RECURSIVE named AS (
    SELECT DISTINCT customer_id, birth_date,
           trim(regexp_replace(lower(nfc_normalize(full_name)), '\s+', ' ', 'g')) AS name
    FROM shoppers WHERE birth_date IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM named a JOIN named b USING (name, birth_date) WHERE name <> ''
),
reached AS (
    SELECT DISTINCT customer_id AS a, customer_id AS b FROM shoppers
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS ids FROM reached GROUP BY a
