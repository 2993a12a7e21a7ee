select booking_id, customer_id, adventure_id, booking_date, trip_date, status, num_travelers, loaded_at
from raw_bookings
where booking_id is not null
qualify row_number() over (partition by booking_id order by loaded_at desc) = 1
