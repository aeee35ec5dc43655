with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n_words from texts
), windows as (
    select *, case when place + 34 <= n_words then string_agg(word, ' ') over ahead end as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
), repeats as (
    select doc_id, word, place, count(passage) over (partition by passage) > 1 as opens_repeat from windows
), marked as (
    select *, bool_or(opens_repeat) over (partition by doc_id order by place rows 34 preceding) as removed from repeats
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join marked using (doc_id)
group by doc_id
