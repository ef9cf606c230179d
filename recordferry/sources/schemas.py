"""Schema definitions for the input tables."""

DATA_DICTIONARY = """
    version_number int, is_current boolean, source_environment string, file_source string,
    record_type string, record_type_translated string,
    legacy_table_name string, legacy_column_name string, legacy_easy_data_type string,
    mfd_schema_name string, table_name string, column_name string, mfd_easy_data_type string,
    sequence_number int, sql_type string, column_length int, decimal_places int, translation_rule string,
    occurrence_flag int, is_base64 int, is_memory_optimized int, has_history_group string, is_history_table string
"""

CONVERSION_RULES = "conversion_rule string, function_name string, rule_description string, is_active boolean"

TYPE_OVERRIDES = "file_source string, column_name string, data_type string"

STAGE_TABLES = "table_id bigint, table_name string, rectype_columns array<string>"

LEGACY_RECORDS = """
    change_id bigint, file_source string, record_key decimal(30,0), record_type string, is_history boolean,
    modification_count int, source_deleted boolean, dts_dttmsp int,
    create_ts timestamp_ntz, modify_ts timestamp_ntz, modify_id string,
    field_pairs array<struct<name: string, value: string>>
"""

STAGE_MESSAGES = "message_id bigint, body string"

WORKBOOKS = "path string, modified_at timestamp_ntz, content binary"

CATALOG_COLUMNS = """
    database_name string, schema_name string, table_name string, temporal_type string,
    ordinal_position int, column_name string, type_name string,
    column_precision int, column_length int, column_scale int, column_default string, is_nullable string
"""

CUSTOMER_CATEGORIES = "customer_category_id bigint, customer_category_name string"

CITIES = "city_id bigint, city_name string"

TRADE_CUSTOMERS = """
    customer_id bigint, customer_name string, bill_to_customer_id bigint, customer_category_id bigint,
    buying_group_id bigint, primary_contact_person_id bigint, alternate_contact_person_id bigint,
    delivery_method_id bigint, delivery_city_id bigint, postal_city_id bigint,
    credit_limit decimal(18,2), account_opened_date date, standard_discount_percentage decimal(18,3),
    is_statement_sent boolean, is_on_credit_hold boolean, payment_days int,
    phone_number string, fax_number string, delivery_run string, run_position string, website_url string,
    delivery_address_line1 string, delivery_address_line2 string, delivery_postal_code string,
    delivery_location binary, postal_address_line1 string, postal_address_line2 string, postal_postal_code string
"""

TRADE_ORDERS = """
    order_id bigint, customer_id bigint, salesperson_person_id bigint, picked_by_person_id bigint,
    contact_person_id bigint, backorder_order_id bigint, order_date date, expected_delivery_date date,
    customer_purchase_order_number string, is_undersupply_backordered boolean,
    comments string, delivery_instructions string, internal_comments string,
    picking_completed_when timestamp_ntz, last_edited_by bigint, last_edited_when timestamp_ntz
"""

TRADE_ORDER_LINES = """
    order_line_id bigint, order_id bigint, stock_item_id bigint, description string, package_type_id bigint,
    quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), picked_quantity int,
    picking_completed_when timestamp_ntz, last_edited_by bigint, last_edited_when timestamp_ntz
"""

# A flat base table and its child table, limited to the columns used by record assembly.
ORDERS = "o_orderkey bigint, o_orderstatus string"
LINEITEM = "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint"

SCHEMAS_BY_TABLE = {
    "data_dictionary": DATA_DICTIONARY,
    "conversion_rules": CONVERSION_RULES,
    "type_overrides": TYPE_OVERRIDES,
    "stage_tables": STAGE_TABLES,
    "legacy_records": LEGACY_RECORDS,
    "stage_messages": STAGE_MESSAGES,
    "workbooks": WORKBOOKS,
    "catalog_columns": CATALOG_COLUMNS,
    "customer_categories": CUSTOMER_CATEGORIES,
    "cities": CITIES,
    "trade_customers": TRADE_CUSTOMERS,
    "trade_orders": TRADE_ORDERS,
    "trade_order_lines": TRADE_ORDER_LINES,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}
