-- The rows of every model and the sum of its metrics.
select model, row_count, case model
    when 'cac_by_channel' then (select sum(cac) from ${cac_by_channel})::decimal(28,4)
    when 'weekly_cohort_retention'
        then (select sum(list_sum([week_0, week_1, week_2, week_3, week_4])) from ${weekly_cohort_retention})::decimal(28,4)
    when 'ltv_cac_ratio' then (select sum(ltv_cac_ratio) from ${ltv_cac_ratio})::decimal(28,4)
    else control_total::decimal(28,4) end as control_total
from ${build_all_layers}
