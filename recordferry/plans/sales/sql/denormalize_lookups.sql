-- uses: load_customers
SELECT row_key::BIGINT AS customer_id, customer_name, category_name, city_name FROM load_customers
