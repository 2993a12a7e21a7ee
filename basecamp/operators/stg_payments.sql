select payment_id, booking_id, payment_method, amount_usd, payment_date, payment_status
from raw_payments
