select booking_id, customer_id, adventure_id, booking_date, trip_date, status, num_travelers
from raw_bookings
where customer_id is null
