select 'payments_to_bookings' as relation,
       count(*) filter (where p.booking_id is not null
                        and not exists (select 1 from raw_bookings b where b.booking_id = p.booking_id)) as orphan_rows,
       count(*) filter (where p.booking_id is null) as null_rows,
       cast(coalesce(sum(p.amount_usd) filter (where p.booking_id is not null
                        and not exists (select 1 from raw_bookings b where b.booking_id = p.booking_id)), 0) as decimal(38, 2)) as orphan_amount_usd
from raw_payments p
union all
select 'reviews_to_bookings',
       count(*) filter (where r.booking_id is not null
                        and not exists (select 1 from raw_bookings b where b.booking_id = r.booking_id)),
       count(*) filter (where r.booking_id is null),
       cast(0 as decimal(38, 2))
from raw_reviews r
union all
select 'bookings_to_customers',
       count(*) filter (where b.customer_id is not null
                        and not exists (select 1 from raw_customers c where c.customer_id = b.customer_id)),
       count(*) filter (where b.customer_id is null),
       cast(0 as decimal(38, 2))
from raw_bookings b
union all
select 'bookings_to_adventures',
       count(*) filter (where b.adventure_id is not null
                        and not exists (select 1 from raw_adventures a where a.adventure_id = b.adventure_id)),
       count(*) filter (where b.adventure_id is null),
       cast(0 as decimal(38, 2))
from raw_bookings b
