-- Runs of days without a rate or a spend figure.
with amounts as ${amounts_to_euros}, spend as ${stage_marketing_spend}, missing (gap_kind, subject, day) as (
    (select distinct 'rate', currency, d.event_date from amounts, ${reporting_days} d where currency <> 'EUR'
        except select 'rate', currency, rate_date from ${euro_rates})
    union all
    (select distinct 'spend', channel, d.event_date from spend, ${reporting_days} d
        except select 'spend', channel, spend_date from spend)
), gaps as (
    select gap_kind, subject, min(day) as gap_start, max(day) as gap_end
    from (select *, day - row_number() over (partition by gap_kind, subject order by day)::int as run from missing)
    group by gap_kind, subject, run
), affected (gap_kind, subject, day) as (
    select 'rate', currency, event_date from amounts
    union all select 'spend', channel, event_date from ${stage_events} where event_type = 'signup'
)
select g.*, count(a.day) as affected_events
from gaps g left join affected a on a.gap_kind = g.gap_kind and a.subject = g.subject and a.day between gap_start and gap_end
group by all
