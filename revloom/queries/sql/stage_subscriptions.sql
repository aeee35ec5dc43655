-- One clean record per subscription, user, status and instant.
with typed as (
    select subscription_id, user_id, plan_id,
        case when regexp_full_match(trim(price, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            and isfinite(try_cast(price as double)) then try_cast(price as double) end as price,
        status,
        upper(trim(currency, ' ')) as currency,
        case when regexp_full_match(start_date, ' *\d{4}-\d\d-\d\d *') then try_cast(start_date as date) end as start_date,
        case when regexp_full_match(trim(created_at, ' '),
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            then timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(created_at, ' '),
                '^(.{10})$', '\1 00:00:00'), '^(.{19}[.0-9]*)$', '\1Z') as timestamptz)) end as created_at,
        case when regexp_full_match(end_date, ' *\d{4}-\d\d-\d\d *') then try_cast(end_date as date) end as end_date
    from raw_subscriptions
), dated as (
    select * exclude (end_date), created_at::date as event_date, coalesce(end_date, date '9999-12-31') as end_date
    from typed
)
select * from dated
where subscription_id is not null and user_id is not null and event_date between date '2026-01-01' and date '2026-02-10'
qualify row_number() over (
    partition by subscription_id, user_id, status, created_at
    order by plan_id, price, currency, start_date, end_date) = 1
