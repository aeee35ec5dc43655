-- Activity by device and campaign, with those fields on just the later load and then on all lines.
-- The statements that type events know neither field, so both travel through them inside the page.
with raw_events as (
    select * replace ({'page': page, 'phase': phase, 'device': device, 'campaign': campaign} as page), null::timestamp as loaded_at
    from (
        select 'before' as phase, * from ${evolve_event_schema}
        union all by name select 'after' as phase, * from ${parsed_event_lines} where not is_corrupt)
), events as (
    select * from (select * exclude (page), unnest(page) from ${clean_events})
    qualify row_number() over (
        partition by phase, event_id, user_id, event_type, o_ts
        order by refers_to_event_id, channel, page, schema_version, amount, currency, tax, device, campaign) = 1
)
select phase, event_date, device, campaign, count(*) filter (not is_amount) as event_count,
    count(distinct user_id) as active_users, coalesce(sum(amount_in_euros), 0)::decimal(18,2) as gross_revenue
from (
    select *, false as is_amount from events
    union all by name select *, true as is_amount from ${converted_events} where event_type = 'purchase')
group by all
