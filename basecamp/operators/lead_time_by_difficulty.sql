with leads as (
    select a.difficulty, cast(datediff('day', b.booking_date, b.trip_date) as integer) as lead_days
    from raw_bookings b
    join raw_adventures a on b.adventure_id = a.adventure_id
    where b.trip_date is not null
),
ranked as (
    select difficulty, lead_days,
           row_number() over (partition by difficulty order by lead_days) as rn,
           count(*) over (partition by difficulty) as n
    from leads
)
select difficulty,
       count(*) as bookings,
       min(lead_days) as min_days,
       max(lead_days) as max_days,
       avg(lead_days) as avg_days,
       min(lead_days) filter (where rn = (n + 1) // 2) as median_days
from ranked
group by difficulty
