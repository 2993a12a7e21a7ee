select review_id, booking_id, rating, review_text, review_date
from raw_reviews
