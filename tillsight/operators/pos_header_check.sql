-- The export header against the known layout: required columns, which are present and under what name.
WITH layout AS (
    SELECT * FROM (VALUES
        ('order_id', true), ('order_datetime', true), ('channel', true), ('event_name', false), ('item_name', true),
        ('category', false), ('quantity', true), ('unit_price', true), ('unit_food_cost', false), ('spice_level', false),
        ('payment_method', false), ('order_type', false), ('customer_id', false), ('discount_amount', false),
        ('tip_amount', false), ('prep_time_minutes', false), ('zip_code', false), ('loyalty_member', false)
    ) AS t(column_name, required)
), src AS (
    SELECT replace(lower(trim(column_name)), ' ', '_') AS normalized, column_name, ordinal_position
    FROM information_schema.columns WHERE table_name = 'pos_export'
), first_src AS (
    SELECT normalized, arg_min(column_name, ordinal_position) AS source_name FROM src GROUP BY normalized
)
SELECT l.column_name, l.required, f.source_name IS NOT NULL AS present, f.source_name
FROM layout l LEFT JOIN first_src f ON f.normalized = l.column_name
