with mix as (
    select payment_method, payment_status, count(*) as payments,
           cast(coalesce(sum(amount_usd), 0) as decimal(38, 2)) as amount_usd
    from raw_payments
    group by payment_method, payment_status
)
select payment_method, payment_status, payments, amount_usd,
       cast(amount_usd as double) / nullif(cast(sum(amount_usd) over () as double), 0) as share_of_amount
from mix
