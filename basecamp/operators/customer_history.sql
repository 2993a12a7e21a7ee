with landed as (select distinct * from raw_customers where customer_id is not null),
compared as (
    select *, row(first_name, last_name, email, signup_date, country) as state,
           lag(row(first_name, last_name, email, signup_date, country)) over (partition by customer_id order by loaded_at) as previous,
           row_number() over (partition by customer_id order by loaded_at) as place
    from landed
),
starts as (select * from compared where place = 1 or state is distinct from previous)
select customer_id, first_name, last_name, email, signup_date, country, loaded_at as valid_from,
       lead(loaded_at) over (partition by customer_id order by loaded_at) as valid_to,
       lead(loaded_at) over (partition by customer_id order by loaded_at) is null as is_current
from starts
