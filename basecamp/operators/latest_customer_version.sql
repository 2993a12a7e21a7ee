select customer_id, first_name, last_name, email, signup_date, country, loaded_at
from raw_customers
where customer_id is not null
qualify row_number() over (partition by customer_id order by loaded_at desc) = 1
