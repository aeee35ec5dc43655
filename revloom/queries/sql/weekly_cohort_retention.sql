-- The share of each signup cohort that is active in weeks 0 to 4.
with events as ${stage_events}
select * from ${cohort_shares}
