-- The reviewed matches between `masters` and the new `customers`.
FROM (
    WITH lefts AS (SELECT reference_id AS id, * FROM masters), rights AS (FROM customers), found AS (
        -- include: rules_met
    )
    -- include: reviewed
)
