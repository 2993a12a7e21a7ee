with recursive edges as (
    select distinct customer_id, lower(trim(email)) as address
    from raw_customers
    where customer_id is not null and email is not null and lower(trim(email)) <> ''
),
ids as (
    select distinct customer_id from raw_customers where customer_id is not null
),
links as (
    select distinct a.customer_id as src, b.customer_id as dst
    from edges a join edges b on a.address = b.address
),
reach(src, dst) as (
    select customer_id, customer_id from ids
    union
    select r.src, l.dst from reach r join links l on r.dst = l.src
)
select src as customer_id, min(dst) as cluster_id, count(distinct dst) as cluster_size
from reach
group by src
