select p.payment_id, p.booking_id, p.payment_method, p.amount_usd, p.payment_date, p.payment_status
from raw_payments p
where p.booking_id is not null
  and not exists (select 1 from raw_bookings b where b.booking_id = p.booking_id)
