-- The least squares line of new users on spend, per channel.
with lines as (
    select channel, count(*) as days, min(x) < max(x) as x_varies, min(y) < max(y) as y_varies,
        regr_slope(y, x) as fitted_slope, regr_intercept(y, x) as fitted_intercept, regr_r2(y, x) as fitted_r2
    from (select channel, spend as x, coalesce(new_user_count, 0) as y from ${cac_by_channel})
    group by channel
)
select channel, days,
    case when x_varies then if(y_varies, fitted_slope, 0) end as slope,
    case when x_varies then fitted_intercept end as intercept,
    case when x_varies and y_varies then fitted_r2 end as r_squared,
    case when slope > 0 then 1 / slope end as marginal_cac
from lines
