-- Every buyer's snapshot of the last day.
select user_id, channel, ltv from ${ltv_per_user} where event_date = date '2026-02-10'
