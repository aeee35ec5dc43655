-- The usable spend rows of the period, repeats included.
select * from (
    select * replace (
        case when regexp_full_match(spend_date, ' *\d{4}-\d\d-\d\d *') then try_cast(spend_date as date) end as spend_date,
        trim(channel, ' ') as channel,
        case when regexp_full_match(trim(spend, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            and isfinite(try_cast(spend as double)) then try_cast(spend as double) end as spend)
    from marketing_spend)
where spend_date between date '2026-01-01' and date '2026-02-10' and channel is not null and spend is not null
