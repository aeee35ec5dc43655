-- How recently and how often each user was active, and what they are worth.
select user_id, date '2026-02-10' - max(event_date) as recency_days, count(distinct event_date) as active_days,
    coalesce(max(ltv), 0)::decimal(18,2) as ltv
from ${stage_events} left join (select user_id, ltv from ${closing_ltv}) using (user_id)
group by user_id
