with deliveries as (
    select distinct on (booking_id, loaded_at) booking_id, loaded_at, status
    from raw_bookings
),
pairs as (
    select booking_id,
           lag(status) over (partition by booking_id order by loaded_at) as from_status,
           status as to_status,
           row_number() over (partition by booking_id order by loaded_at) as seq
    from deliveries
)
select from_status, to_status, count(*) as transitions, count(distinct booking_id) as bookings
from pairs
where seq > 1 and from_status is distinct from to_status
group by from_status, to_status
