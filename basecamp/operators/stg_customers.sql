select customer_id, first_name, last_name, email, signup_date, country
from raw_customers
