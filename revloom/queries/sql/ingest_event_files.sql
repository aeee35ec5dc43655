-- The bronze rows of the event lines.
select * exclude (device, campaign) from ${parsed_event_lines}
