with booked as (select distinct customer_id, adventure_id from raw_bookings where customer_id is not null),
customers as (select adventure_id, count(*) as n from booked group by adventure_id),
pairs as (
    select a.adventure_id, b.adventure_id as suggested_adventure_id, count(*) as shared_customers
    from booked a join booked b on a.customer_id = b.customer_id and a.adventure_id <> b.adventure_id
    group by all
),
scored as (
    select p.adventure_id, p.suggested_adventure_id, p.shared_customers,
           p.shared_customers / (x.n + y.n - p.shared_customers) as overlap
    from pairs p
    join customers x on x.adventure_id = p.adventure_id
    join customers y on y.adventure_id = p.suggested_adventure_id
    where p.adventure_id in (select adventure_id from raw_adventures)
      and p.suggested_adventure_id in (select adventure_id from raw_adventures where is_active)
)
select adventure_id,
       cast(row_number() over (partition by adventure_id order by overlap desc, suggested_adventure_id) as int) as suggestion_rank,
       suggested_adventure_id, shared_customers, overlap
from scored
qualify suggestion_rank <= 5
