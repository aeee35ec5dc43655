-- The bronze rows of the spend files.
select * exclude (file_id) from ${parsed_spend_files}
