select booking_id, customer_id, adventure_id, booking_date, trip_date, status, num_travelers, loaded_at
from raw_bookings
