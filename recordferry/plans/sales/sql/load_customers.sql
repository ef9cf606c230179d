SELECT customer_category_id::VARCHAR AS partition_key, customer_id::VARCHAR AS row_key, customer_name,
  bill_to_customer_id, customer_category_id, customer_category_name AS category_name, buying_group_id,
  primary_contact_person_id, delivery_method_id, credit_limit::VARCHAR AS credit_limit, account_opened_date,
  standard_discount_percentage::VARCHAR AS standard_discount_percentage, is_statement_sent, is_on_credit_hold,
  payment_days, phone_number, website_url, delivery_address_line1, delivery_address_line2, city_name,
  delivery_postal_code, postal_address_line1, postal_address_line2, postal_postal_code
FROM trade_customers JOIN customer_categories USING (customer_category_id) JOIN cities ON city_id = delivery_city_id
