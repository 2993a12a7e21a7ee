select booking_id as value, count(*) as n_records
from raw_bookings
where booking_id is not null
group by booking_id
having count(*) > 1
