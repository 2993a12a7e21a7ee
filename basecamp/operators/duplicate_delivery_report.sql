with t as (
    select 'raw_customers' as table_name, count(*) as total_rows, count(distinct customer_id) as distinct_keys,
           count(*) - (select count(*) from (select distinct * from raw_customers)) as exact_copies,
           (select count(*) from (
               select customer_id from (select distinct customer_id, first_name, last_name, email, signup_date, country from raw_customers)
               where customer_id is not null group by customer_id having count(*) > 1)) as conflicting_keys
    from raw_customers
    union all
    select 'raw_adventures', count(*), count(distinct adventure_id),
           count(*) - (select count(*) from (select distinct * from raw_adventures)),
           (select count(*) from (
               select adventure_id from (select distinct * from raw_adventures)
               where adventure_id is not null group by adventure_id having count(*) > 1))
    from raw_adventures
    union all
    select 'raw_bookings', count(*), count(distinct booking_id),
           count(*) - (select count(*) from (select distinct * from raw_bookings)),
           (select count(*) from (
               select booking_id from (select distinct booking_id, customer_id, adventure_id, booking_date, trip_date, status, num_travelers from raw_bookings)
               where booking_id is not null group by booking_id having count(*) > 1))
    from raw_bookings
    union all
    select 'raw_payments', count(*), count(distinct payment_id),
           count(*) - (select count(*) from (select distinct * from raw_payments)),
           (select count(*) from (
               select payment_id from (select distinct payment_id, booking_id, payment_method, amount_usd, payment_date, payment_status from raw_payments)
               where payment_id is not null group by payment_id having count(*) > 1))
    from raw_payments
    union all
    select 'raw_reviews', count(*), count(distinct review_id),
           count(*) - (select count(*) from (select distinct * from raw_reviews)),
           (select count(*) from (
               select review_id from (select distinct review_id, booking_id, rating, review_text, review_date from raw_reviews)
               where review_id is not null group by review_id having count(*) > 1))
    from raw_reviews
)
select table_name, cast(total_rows as bigint) as total_rows, cast(distinct_keys as bigint) as distinct_keys,
       cast(exact_copies as bigint) as exact_copies, cast(conflicting_keys as bigint) as conflicting_keys
from t
