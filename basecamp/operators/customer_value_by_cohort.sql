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
per_month as (
    select f.customer_id, cast(date_trunc('month', f.booking_date) as date) as month,
           count(*) as b, sum(f.total_paid_usd) as paid
    from fct_bookings f
    where exists (select 1 from raw_customers c where c.customer_id = f.customer_id)
    group by 1, 2
),
cohorts as (
    select customer_id, min(month) as cohort_month from per_month group by customer_id
),
sizes as (
    select cohort_month, count(*) as cohort_size from cohorts group by cohort_month
),
curve as (
    select c.cohort_month,
           cast((year(p.month) - year(c.cohort_month)) * 12 + month(p.month) - month(c.cohort_month) as integer) as months_since,
           cast(sum(p.b) as bigint) as bookings,
           cast(coalesce(sum(p.paid), 0) as decimal(38, 2)) as spend_usd
    from per_month p join cohorts c on p.customer_id = c.customer_id
    group by 1, 2
)
select v.cohort_month, v.months_since, s.cohort_size, v.bookings, v.spend_usd,
       cast(sum(v.spend_usd) over (partition by v.cohort_month order by v.months_since rows between unbounded preceding and current row) as decimal(38, 2)) as cumulative_spend_usd,
       cast(sum(v.spend_usd) over (partition by v.cohort_month order by v.months_since rows between unbounded preceding and current row) as double) / s.cohort_size as spend_per_customer_usd
from curve v join sizes s on v.cohort_month = s.cohort_month
