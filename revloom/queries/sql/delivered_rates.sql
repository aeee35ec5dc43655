-- The readable lines of the rate files, typed.
with currency_rates as (select * exclude (file_name, is_corrupt) from ${parsed_rate_files} where not is_corrupt)
select * from ${stage_currency_rates}
