with signup as (
    select customer_id, max(signup_date) as signup_date
    from raw_customers where customer_id is not null group by customer_id
)
select b.booking_id, 'trip_before_booking' as rule, b.booking_date, b.trip_date, cast(null as date) as signup_date
from raw_bookings b where b.trip_date < b.booking_date
union all
select b.booking_id, 'booked_before_signup', b.booking_date, b.trip_date, s.signup_date
from raw_bookings b join signup s on b.customer_id = s.customer_id
where b.booking_date < s.signup_date
union all
select b.booking_id, 'trip_far_ahead', b.booking_date, b.trip_date, cast(null as date)
from raw_bookings b where datediff('day', b.booking_date, b.trip_date) > 365
