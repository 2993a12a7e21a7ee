select 'staging' as layer, 'stg_customers' as name, 'view' as kind, count(*) as row_count from raw_customers
union all select 'staging', 'stg_adventures', 'view', count(*) from raw_adventures
union all select 'staging', 'stg_bookings', 'view', count(*) from raw_bookings
union all select 'staging', 'stg_payments', 'view', count(*) from raw_payments
union all select 'staging', 'stg_reviews', 'view', count(*) from raw_reviews
union all select 'marts', 'dim_customers', 'table', count(*) from raw_customers
union all select 'marts', 'dim_adventures', 'table', count(*) from raw_adventures
union all select 'marts', 'fct_bookings', 'table', count(*) from raw_bookings
union all select 'marts', 'customer_metrics', 'table', count(*)
          from (select distinct customer_id, first_name, last_name from raw_customers)
union all select 'marts', 'adventure_reporting', 'table', count(*)
          from (select distinct adventure_id, adventure_name, category from raw_adventures)
