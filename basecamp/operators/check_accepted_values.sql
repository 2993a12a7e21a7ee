select cast(status as varchar) as value, count(*) as n_records
from raw_bookings
where status is not null and status not in ('completed', 'confirmed', 'cancelled')
group by status
