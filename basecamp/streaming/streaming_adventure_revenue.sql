with latest as (
    select booking_id, adventure_id
    from raw_bookings
    where booking_id is not null
    qualify row_number() over (partition by booking_id order by loaded_at desc) = 1
),
paid as (
    select booking_id, sum(amount_usd) as paid from raw_payments where booking_id is not null group by booking_id
)
select l.adventure_id, count(*) as bookings, cast(coalesce(sum(p.paid), 0) as decimal(38, 2)) as revenue_usd
from latest l
left join paid p on l.booking_id = p.booking_id
where l.adventure_id is not null
group by l.adventure_id
