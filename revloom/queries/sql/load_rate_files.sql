-- The bronze rows of the rate files.
select * exclude (file_id) from ${parsed_rate_files}
