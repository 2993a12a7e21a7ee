with lags as (
    select 'raw_customers' as table_name, cast(datediff('day', signup_date, cast(loaded_at at time zone 'UTC' as date)) as integer) as lag
    from raw_customers where signup_date is not null
    union all
    select 'raw_bookings', cast(datediff('day', booking_date, cast(loaded_at at time zone 'UTC' as date)) as integer)
    from raw_bookings where booking_date is not null
    union all
    select 'raw_payments', cast(datediff('day', payment_date, cast(loaded_at at time zone 'UTC' as date)) as integer)
    from raw_payments where payment_date is not null
    union all
    select 'raw_reviews', cast(datediff('day', review_date, cast(loaded_at at time zone 'UTC' as date)) as integer)
    from raw_reviews where review_date is not null
),
ranked as (
    select table_name, lag,
           count(*) over (partition by table_name order by lag range between unbounded preceding and current row) as at_most,
           count(*) over (partition by table_name) as n
    from lags
)
select table_name,
       cast(max(n) as bigint) as rows,
       cast(count(*) filter (where lag > 1) as bigint) as late_rows,
       max(lag) as max_lag_days,
       min(lag) filter (where at_most * 100 >= n * 99) as p99_lag_days
from ranked
group by table_name
