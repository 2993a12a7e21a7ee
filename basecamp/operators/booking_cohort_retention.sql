with activity as (
    select distinct b.customer_id, cast(date_trunc('month', b.booking_date) as date) as month
    from raw_bookings b
    where b.booking_date is not null
      and exists (select 1 from raw_customers c where c.customer_id = b.customer_id)
),
cohorts as (
    select customer_id, min(month) as cohort_month from activity group by customer_id
),
sizes as (
    select cohort_month, count(*) as cohort_size from cohorts group by cohort_month
)
select c.cohort_month,
       cast((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) as integer) as months_since,
       s.cohort_size,
       count(*) as active_customers
from activity a
join cohorts c on a.customer_id = c.customer_id
join sizes s on c.cohort_month = s.cohort_month
group by 1, 2, 3
