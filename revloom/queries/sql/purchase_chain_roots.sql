-- Chains walked down from their roots. What is never reached lies on or below a loop.
with recursive nodes as materialized (
    select event_id, refers_to_event_id as parent
    from ${stage_events}
    where event_type in ('purchase', 'refund')
    qualify row_number() over (partition by event_id order by o_ts, user_id, event_type) = 1
), chains (event_id, root_event_id, depth) as (
    select event_id, event_id, 0 from nodes where parent is null or parent not in (select event_id from nodes)
    union all
    select n.event_id, root_event_id, depth + 1 from chains c join nodes n on n.parent = c.event_id
)
select event_id, root_event_id, depth,
    case when depth is not null then count(*) over (partition by root_event_id) end as chain_size,
    depth is null as in_loop
from nodes left join chains using (event_id)
