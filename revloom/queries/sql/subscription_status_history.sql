-- The versions of each subscription.
with records as (
    select *, row(status, plan_id, price, currency, start_date, end_date) as terms
    from ${stage_subscriptions}
    qualify row_number() over (partition by subscription_id, user_id, created_at order by status) = 1
), changes as (
    select * from records
    qualify terms is distinct from lag(terms) over (partition by subscription_id, user_id order by created_at)
)
select subscription_id, user_id, row_number() over history::int as version_number,
    status, plan_id, price, currency, start_date, end_date,
    created_at as valid_from, lead(created_at) over history as valid_to
from changes
window history as (partition by subscription_id, user_id order by created_at)
