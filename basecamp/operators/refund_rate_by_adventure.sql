with fct_bookings as (
    select b.booking_id, b.customer_id, b.adventure_id, b.booking_date, b.trip_date, b.status, b.num_travelers,
           cast(coalesce(p.total_paid_usd, 0) as decimal(38, 2)) as total_paid_usd,
           coalesce(p.payment_count, 0) as payment_count,
           p.last_payment_date,
           coalesce(p.has_refund, false) as has_refund,
           r.avg_rating, r.review_count, r.latest_review_date
    from raw_bookings b
    left join (
        select booking_id, sum(amount_usd) as total_paid_usd, count(*) as payment_count,
               max(payment_date) as last_payment_date, bool_or(payment_status = 'refunded') as has_refund
        from raw_payments group by booking_id
    ) p on b.booking_id = p.booking_id
    left join (
        select booking_id, avg(rating) as avg_rating, count(*) as review_count, max(review_date) as latest_review_date
        from raw_reviews group by booking_id
    ) r on b.booking_id = r.booking_id
),
refunded as (
    select booking_id, sum(amount_usd) as refunded_usd
    from raw_payments where payment_status = 'refunded' and booking_id is not null
    group by booking_id
)
select a.adventure_id,
       count(f.booking_id) as bookings,
       count(*) filter (where f.has_refund) as refunded_bookings,
       (count(*) filter (where f.has_refund)) / nullif(count(f.booking_id), 0) as refund_rate,
       cast(coalesce(sum(r.refunded_usd), 0) as decimal(38, 2)) as refunded_usd
from raw_adventures a
left join fct_bookings f on a.adventure_id = f.adventure_id
left join refunded r on f.booking_id = r.booking_id
group by a.adventure_id
