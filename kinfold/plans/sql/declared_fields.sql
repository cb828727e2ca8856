FROM (VALUES
    ('customer', 1, 'customer_id', 'string', 100),
    ('customer', 2, 'first_name', 'string', 160),
    ('customer', 3, 'last_name', 'string', 160),
    ('customer', 4, 'email_address', 'string', 200),
    ('customer', 5, 'phone_number', 'string', 40),
    ('customer', 6, 'address', 'string', 400),
    ('customer', 7, 'date_of_birth', 'date', NULL),
    ('customer', 8, 'account_status', 'string', 20),
    ('customer', 9, 'country', 'string', 100),
    ('customer', 10, 'source_system', 'string', 50),
    ('product', 1, 'product_id', 'string', 100),
    ('product', 2, 'product_name', 'string', 200),
    ('product', 3, 'category', 'string', 100),
    ('product', 4, 'price', 'decimal', NULL),
    ('product', 5, 'currency', 'string', 20),
    ('product', 6, 'supplier_id', 'string', 100),
    ('product', 7, 'stock_level', 'integer', NULL),
    ('product', 8, 'discontinued', 'boolean', NULL),
    ('supplier', 1, 'supplier_id', 'string', 100),
    ('supplier', 2, 'supplier_name', 'string', 200),
    ('supplier', 3, 'contact_name', 'string', 200),
    ('supplier', 4, 'phone_number', 'string', 40),
    ('supplier', 5, 'email_address', 'string', 200),
    ('supplier', 6, 'address', 'string', 400),
    ('supplier', 7, 'country', 'string', 100),
    ('sales', 1, 'transaction_id', 'string', 100),
    ('sales', 2, 'customer_id', 'string', 100),
    ('sales', 3, 'product_id', 'string', 100),
    ('sales', 4, 'transaction_date', 'date', NULL),
    ('sales', 5, 'quantity', 'integer', NULL),
    ('sales', 6, 'total_amount', 'decimal', NULL),
    ('sales', 7, 'currency', 'string', 20),
    ('sales', 8, 'payment_method', 'string', 40)
) AS declared(entity, place, column_name, type, max_length)
