-- The bronze rows of the subscription files.
with pieces as (
    select file_name, ends_with(file_name, '.ndjson') as by_line,
        unnest(if(by_line, string_split(file_text, chr(10)), [file_text])) as piece
    from subscription_files
), documents as (
    select file_name, by_line, if(json_valid(piece), piece, 'null')::json as document
    from pieces
    where regexp_matches(piece, '\S')
), objects as (
    select file_name, unnest(case
        when json_type(document) = 'OBJECT' then [document]
        when json_type(document) = 'ARRAY' and not by_line
            and len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
            then json_extract(document, '$[*]')
        else [null::json] end) as object
    from documents
)
select file_name,
    object ->> 'subscription_id' as subscription_id,
    object ->> 'user_id' as user_id,
    object ->> 'plan_id' as plan_id,
    object ->> 'price' as price,
    object ->> 'status' as status,
    object ->> 'currency' as currency,
    object ->> 'start_date' as start_date,
    object ->> 'end_date' as end_date,
    object ->> 'created_at' as created_at,
    object is null as is_corrupt
from objects
