select booking_id,
       cast(sum(amount_usd) as decimal(38, 2)) as total_paid_usd,
       count(*) as payment_count,
       max(payment_date) as last_payment_date,
       bool_or(payment_status = 'refunded') as has_refund
from raw_payments
group by booking_id
