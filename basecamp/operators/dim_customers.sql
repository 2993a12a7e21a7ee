select customer_id, first_name, last_name, email, signup_date, country,
       cast(datediff('day', signup_date, current_date) as bigint) as customer_tenure_days
from raw_customers
