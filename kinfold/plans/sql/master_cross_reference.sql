-- uses: customer_members
SELECT master_id, id, customer_id, source_system, id = reference_id AS is_reference,
       count(*) OVER (PARTITION BY id) AS master_count
FROM customer_members
