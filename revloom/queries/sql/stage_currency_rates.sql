-- Every rate row, typed.
select * replace (
    case when regexp_full_match(rate_date, ' *\d{4}-\d\d-\d\d *') then try_cast(rate_date as date) end as rate_date,
    case when regexp_full_match(trim(rate, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        and isfinite(try_cast(rate as double)) then try_cast(rate as double) end as rate)
from currency_rates
