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
prices as (
    select adventure_id, max(price_usd) as price_usd
    from raw_adventures where adventure_id is not null
    group by adventure_id having count(*) = 1
),
due as (
    select f.booking_id, f.adventure_id, f.status, f.total_paid_usd,
           cast(p.price_usd * f.num_travelers as decimal(38, 2)) as due_usd
    from fct_bookings f
    join prices p on f.adventure_id = p.adventure_id
    where f.status in ('completed', 'confirmed')
)
select booking_id, adventure_id, status, due_usd, total_paid_usd as paid_usd,
       cast(due_usd - total_paid_usd as decimal(38, 2)) as shortfall_usd,
       case when total_paid_usd = 0 then 'unpaid' when total_paid_usd < due_usd then 'part_paid' else 'overpaid' end as state
from due
where due_usd is not null and due_usd <> total_paid_usd
