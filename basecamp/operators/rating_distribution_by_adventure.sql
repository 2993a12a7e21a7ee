with matched as (
    select b.adventure_id, r.rating
    from raw_reviews r
    join raw_bookings b on r.booking_id = b.booking_id
    join raw_adventures a on b.adventure_id = a.adventure_id
),
counts as (
    select adventure_id, rating, count(*) as reviews from matched group by adventure_id, rating
)
select adventure_id, rating, reviews,
       reviews / sum(reviews) over (partition by adventure_id) as share
from counts
