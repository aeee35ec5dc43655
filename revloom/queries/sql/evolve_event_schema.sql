-- Two loads of events, of which only the second has the added fields.
select * exclude (file_name, is_corrupt, device, campaign, load_number),
    if(load_number = 2, device, null) as device,
    if(load_number = 2, campaign, null) as campaign,
    load_number
from (select *, if(file_name < 'events-2026-01-28', 1, 2) as load_number from ${parsed_event_lines})
where not is_corrupt
