select booking_id,
       avg(rating) as avg_rating,
       count(*) as review_count,
       max(review_date) as latest_review_date
from raw_reviews
group by booking_id
