-- The users seen by the cutoff, and whether they stayed away after it.
select user_id, (max(event_date) <= date '2026-01-27')::int as churned
from ${stage_events}
group by user_id
having min(event_date) <= date '2026-01-27'
