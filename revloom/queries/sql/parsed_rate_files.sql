-- The fields of every line of the rate files.
with lines as (
    select file_id, file_name, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) as line from rate_files
), cells as (
    select file_id, file_name, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')) as cells
    from lines
    where line <> ''
)
select file_id, file_name,
    if(len(cells) = 4, cells[1], null) as rate_date,
    if(len(cells) = 4, cells[2], null) as from_currency,
    if(len(cells) = 4, cells[3], null) as to_currency,
    if(len(cells) = 4, cells[4], null) as rate,
    len(cells) <> 4 as is_corrupt
from cells
