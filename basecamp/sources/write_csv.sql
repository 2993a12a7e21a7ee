select review_id, booking_id, rating, nullif(review_text, '') as review_text, review_date
from raw_reviews
