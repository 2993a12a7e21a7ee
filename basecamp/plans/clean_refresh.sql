with customers as (select distinct customer_id from raw_customers),
adventures as (select distinct adventure_id from raw_adventures),
bookings as (
    select * replace (lower(trim(status, ' ')) as status) from raw_bookings
    qualify row_number() over (partition by booking_id order by loaded_at desc) = 1
),
kept as (
    select * from bookings
    where customer_id in (from customers) and adventure_id in (from adventures)
      and coalesce(status in ('completed', 'confirmed', 'cancelled'), true)
),
payments as (
    select * replace (lower(trim(payment_status, ' ')) as payment_status) from raw_payments
    qualify row_number() over (partition by payment_id order by loaded_at desc) = 1
),
paid as (
    select booking_id, sum(amount_usd) as total_paid_usd, count(*) as payment_count, max(payment_date) as last_payment_date,
           coalesce(bool_or(payment_status = 'refunded'), false) as has_refund
    from payments
    where coalesce(payment_status in ('paid', 'refunded'), true)
    group by booking_id
),
reviews as (
    select * from raw_reviews qualify row_number() over (partition by review_id order by loaded_at desc) = 1
),
rated as (
    select booking_id, avg(rating) as avg_rating, count(*) as review_count, max(review_date) as latest_review_date
    from reviews where coalesce(rating between 1 and 5, true)
    group by booking_id
)
select k.booking_id, k.customer_id, k.adventure_id, k.booking_date, k.trip_date, k.status, k.num_travelers,
       cast(coalesce(p.total_paid_usd, 0) as decimal(38, 2)) as total_paid_usd,
       coalesce(p.payment_count, 0) as payment_count, p.last_payment_date,
       coalesce(p.has_refund, false) as has_refund,
       r.avg_rating, r.review_count, r.latest_review_date
from kept k left join paid p using (booking_id) left join rated r using (booking_id)
