with current_bookings as (
    select * from raw_bookings
    where booking_id is not null
    qualify row_number() over (partition by booking_id order by loaded_at desc) = 1
),
departures as (
    select adventure_id, trip_date, count(*) as bookings, cast(coalesce(sum(num_travelers), 0) as bigint) as booked_travelers
    from current_bookings
    where status is distinct from 'cancelled' and adventure_id is not null and trip_date is not null
    group by adventure_id, trip_date
)
select adventure_id, trip_date, bookings, booked_travelers, max_travelers,
       booked_travelers / nullif(max_travelers, 0) as utilisation
from departures left join raw_group_limits using (adventure_id)
