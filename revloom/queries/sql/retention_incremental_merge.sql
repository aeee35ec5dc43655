-- The retention of the events seen after each run.
with staged as ${stage_events}
select 1 as run_number, *, cohort_week + 34 >= date '2026-01-01' as rewritten
from (with events as (select * from staged where event_date <= date '2026-01-14') select * from ${cohort_shares})
union all
select 2 as run_number, *, cohort_week + 34 >= date '2026-01-15' as rewritten
from (with events as (select * from staged where event_date <= date '2026-01-28') select * from ${cohort_shares})
union all
select 3 as run_number, *, cohort_week + 34 >= date '2026-01-29' as rewritten
from (with events as (select * from staged where event_date <= date '2026-02-04') select * from ${cohort_shares})
union all
select 4 as run_number, *, cohort_week + 34 >= date '2026-02-05' as rewritten
from (with events as (select * from staged where event_date <= date '2026-02-10') select * from ${cohort_shares})
