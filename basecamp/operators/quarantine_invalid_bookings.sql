select b.booking_id, b.customer_id, b.adventure_id, b.booking_date, b.trip_date, b.status, b.num_travelers,
       case
           when b.customer_id is null then 'null_customer_id'
           when b.adventure_id is null then 'null_adventure_id'
           when not exists (select 1 from raw_customers c where c.customer_id = b.customer_id) then 'unknown_customer'
           when not exists (select 1 from raw_adventures a where a.adventure_id = b.adventure_id) then 'unknown_adventure'
           when b.status is null or b.status not in ('completed', 'confirmed', 'cancelled') then 'bad_status'
           when b.trip_date is null or b.trip_date < b.booking_date then 'trip_before_booking'
           when b.num_travelers is null or b.num_travelers < 1 then 'bad_travelers'
       end as reason
from raw_bookings b
