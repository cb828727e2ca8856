-- uses: cleanse_load_customers
WITH shared AS (
    SELECT name_column, other_column, name_value, other_value,
           count(*) AS record_count, count(*) * (count(*) - 1) // 2 AS pair_count
    FROM (SELECT * REPLACE (date_of_birth::VARCHAR AS date_of_birth) FROM cleanse_load_customers)
    UNPIVOT (name_value FOR name_column IN (first_name, last_name))
    UNPIVOT (other_value FOR other_column IN (email_address, date_of_birth, phone_number, address))
    WHERE name_column = 'first_name' OR other_column IN ('email_address', 'date_of_birth')
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT name_column, other_column,
       row_number() OVER (same_key ORDER BY record_count DESC, name_value, other_value)::INT AS size_rank,
       name_value, other_value, record_count, pair_count, (sum(pair_count) OVER same_key)::BIGINT AS key_pair_total
FROM shared
WINDOW same_key AS (PARTITION BY name_column, other_column)
QUALIFY size_rank <= 20
