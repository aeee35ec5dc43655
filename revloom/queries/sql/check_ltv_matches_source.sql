-- Users whose value, as published when the period ended, differs from all their revenue.
with published as (
    with raw_events as (select * from main.raw_events where make_timestamp(epoch_us(loaded_at)) < date '2026-02-11')
    select user_id, ltv from ${closing_ltv}
), expected as (
    select user_id, sum(revenue)::decimal(18,2) as expected_ltv from ${user_revenue} group by user_id
)
select * from published join expected using (user_id) where abs(ltv - expected_ltv) > 0.01
