-- The rows for which each rule is true, false or unknown.
with rules (rule_name, outcomes) as (
    select 'amount_not_negative', list(amount >= 0) from ${amounts_to_euros}
    union all select 'tax_within_amount', list(tax <= amount) from ${amounts_to_euros}
    union all select 'price_not_negative', list(price >= 0) from ${stage_subscriptions}
    union all select 'starts_before_end', list(start_date <= end_date) from ${stage_subscriptions}
    union all select 'cac_matches_spend', list(abs(cac::double - spend / new_user_count) < 0.0001) from ${cac_by_channel}
)
select rule_name,
    coalesce(len([holds for holds in outcomes if holds]), 0) as true_rows,
    coalesce(len([holds for holds in outcomes if not holds]), 0) as false_rows,
    coalesce(len([holds for holds in outcomes if holds is null]), 0) as unknown_rows,
    false_rows = 0 as passed
from rules
