with flagged as (
    select booking_date, num_travelers,
           epoch_us(loaded_at) >= (datediff('day', date '1970-01-01', booking_date) + 4) * 86400000000 as late
    from raw_bookings
)
select booking_date,
       count(*) filter (where not late) as on_time_rows,
       count(*) filter (where late) as late_rows,
       cast(coalesce(sum(num_travelers) filter (where not late), 0) as bigint) as on_time_travelers
from flagged
group by booking_date
