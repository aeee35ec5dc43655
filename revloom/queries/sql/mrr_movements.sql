-- Each day's change in recurring revenue, by kind.
select date_day, currency,
    sum(before)::decimal(18,2) as opening_mrr,
    sum(if(before = 0 and not paid_earlier, mrr, 0))::decimal(18,2) as new_mrr,
    sum(if(before = 0 and paid_earlier, mrr, 0))::decimal(18,2) as reactivated_mrr,
    sum(if(before > 0 and mrr > before, mrr - before, 0))::decimal(18,2) as expansion_mrr,
    sum(if(mrr > 0 and mrr < before, before - mrr, 0))::decimal(18,2) as contraction_mrr,
    sum(if(mrr = 0, before, 0))::decimal(18,2) as churned_mrr,
    sum(mrr)::decimal(18,2) as closing_mrr
from ${daily_user_mrr} semi join ${date_spine} using (date_day)
group by date_day, currency
having opening_mrr > 0 or closing_mrr > 0
