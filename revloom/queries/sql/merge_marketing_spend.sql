-- The spend of the last file that has a day and channel, else the original.
with restated as (
    with marketing_spend as (select * from ${parsed_spend_files} where not is_corrupt)
    select spend_date, channel, spend, file_id from ${typed_spend}
    qualify row_number() over (partition by spend_date, channel order by file_id desc, spend desc) = 1
)
select spend_date, channel, coalesce(r.spend, o.spend) as spend, o.spend as original_spend, file_id
from ${stage_marketing_spend} o full join restated r using (spend_date, channel)
