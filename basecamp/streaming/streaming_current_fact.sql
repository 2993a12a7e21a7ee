with latest as (
    select booking_id, customer_id, adventure_id, booking_date, trip_date, status, num_travelers
    from raw_bookings
    where booking_id is not null
    qualify row_number() over (partition by booking_id order by loaded_at desc) = 1
),
payment_agg as (
    select booking_id, sum(amount_usd) as total_paid_usd, count(*) as payment_count,
           max(payment_date) as last_payment_date, bool_or(payment_status = 'refunded') as has_refund
    from raw_payments group by booking_id
),
reviews_agg as (
    select booking_id, avg(rating) as avg_rating, count(*) as review_count, max(review_date) as latest_review_date
    from raw_reviews group by booking_id
)
select b.booking_id, b.customer_id, b.adventure_id, b.booking_date, b.trip_date, b.status, b.num_travelers,
       cast(coalesce(p.total_paid_usd, 0) as decimal(38, 2)) as total_paid_usd,
       coalesce(p.payment_count, 0) as payment_count,
       p.last_payment_date,
       coalesce(p.has_refund, false) as has_refund,
       r.avg_rating, r.review_count, r.latest_review_date
from latest b
left join payment_agg p on b.booking_id = p.booking_id
left join reviews_agg r on b.booking_id = r.booking_id
