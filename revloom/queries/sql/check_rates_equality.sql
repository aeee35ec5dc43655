-- Rates that the stored table and the delivered files hold a different number of times.
select rate_date, from_currency, to_currency, rate,
    count(*) filter (file_id is null) as stored_count, count(file_id) as delivered_count
from (select * from ${stage_currency_rates} union all by name select * from ${delivered_rates})
group by all
having stored_count <> delivered_count
