with texts as (
    select doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select doc_id, text from documents union all by name select item_id, text from benchmark)
), item_windows as (
    select item_id, width, array_to_string(words[place : place + width - 1], ' ') as passage
    from (
        select *, least(len(words), 10) as width, unnest(range(1, len(words) - width + 2)) as place
        from texts where doc_id is null and len(words) > 0)
), document_windows as (
    select doc_id, width, unnest(range(1, len(words) - width + 2)) as place,
        unnest([array_to_string(words[at_word : at_word + width - 1], ' ') for at_word in range(1, len(words) - width + 2)]) as passage
    from texts, (select distinct width from item_windows) where doc_id is not null
), hits as (
    select doc_id, item_id::varchar as item, unnest(range(place, place + width)) as word
    from document_windows join item_windows using (width, passage)
), found as (
    select doc_id, count(distinct word) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as items
    from hits group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, found.n_hit is not null as contaminated
from texts left join found using (doc_id)
where doc_id is not null
