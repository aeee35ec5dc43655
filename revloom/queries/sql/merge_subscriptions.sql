-- The current record of every subscription.
select * from ${stage_subscriptions}
qualify row_number() over (partition by subscription_id, user_id order by created_at desc, status) = 1
