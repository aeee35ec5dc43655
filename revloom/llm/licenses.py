"""License notice detection using only built-in Spark expressions.

Each text is split into sliding windows of word shingles with 50% overlap, using one window size per
template size class. MinHash LSH retrieves candidate templates for each window, and a containment
check verifies them. The number of bands is derived from the minimum Jaccard similarity of a matching
window, which bounds the false negative probability.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.llm.notices import NOTICES
from revloom.sources.literals import create_local_df

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_CHARACTERS = 2_000_000


@dataclass(frozen=True)
class WindowScale:
    """Parameters for windows of ``2 * stride`` shingles, used for templates that fit in one stride."""

    stride: int
    bands: int
    fewest_shared: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license``, with ``containment`` and word offsets ``start`` and ``end``.

    ``templates`` holds (license name, text) pairs. Texts need at least three words, and names may repeat.
    Case and punctuation are ignored. A passage matches if it contains at least ``min_containment`` of a
    template's shingles and is no longer than the template length divided by ``min_containment``. Only the
    best match per license is returned, ranked by highest containment, earliest start, then longest span.

    Texts are never truncated. Null texts, texts shorter than three words and rows with a null id produce
    no matches, and duplicate rows are reported once. Other columns are ignored, regardless of their
    names. Empty input returns no rows.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment must lie in (0, 1] and miss_probability in (0, 1)"
        )
    shingled = _shingle_templates(docs, templates)
    scales = plan_scales(
        [len(shingles) for _, shingles in shingled], min_containment, miss_probability
    )
    catalog = create_local_df(
        docs.sparkSession,
        [
            (name, shingles, _stride_for(len(shingles), min_containment))
            for name, shingles in shingled
        ],
        "license string, template array<long>, stride int",
    ).withColumn("template_id", F.xxhash64("license", "template"))
    bands = catalog.select(
        "template_id", F.explode(_band_keys("template", scales)).alias("band")
    )

    windows = _candidate_windows(
        docs, scales, {shingle for _, shingles in shingled for shingle in shingles}
    )
    candidates = (
        windows.select(
            "doc_id",
            "origin",
            "shingles",
            F.explode(_band_keys("shingles", scales)).alias("band"),
        )
        .join(F.broadcast(bands), "band")
        .drop("band")
        .distinct()
        .join(F.broadcast(catalog), "template_id")
    )
    return _best_matches(candidates, min_containment)


def plan_scales(
    template_sizes: Sequence[int], min_containment: float, miss_probability: float
) -> list[WindowScale]:
    """Compute the window strides and their LSH band counts from each template's distinct shingle count."""
    sizes_by_stride: dict[int, list[int]] = {}
    for size in template_sizes:
        sizes_by_stride.setdefault(_stride_for(size, min_containment), []).append(size)
    scales = []
    for stride, sizes in sorted(sizes_by_stride.items()):
        min_overlaps = {
            size: math.ceil(min_containment * size - 1e-9) for size in sizes
        }
        min_jaccard = min(
            count / (2 * stride + size - count) for size, count in min_overlaps.items()
        )
        bands = math.ceil(
            math.log(miss_probability) / math.log1p(-(min_jaccard**ROWS_PER_BAND))
        )
        scales.append(WindowScale(stride, bands, min(min_overlaps.values())))
    return scales


def _stride_for(template_size: int, min_containment: float) -> int:
    """Return a power-of-two stride large enough that any matching passage fits in a single window."""
    return 1 << (math.floor(template_size / min_containment) - 1).bit_length()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, preventing the optimizer from inlining it into each loop iteration in ``body``."""
    return F.transform(F.array(value), body)[0]


def _shingles() -> Column:
    """Return the hashed word shingles of ``text``, in order."""

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(
                word, *(words[i + offset] for offset in range(1, SHINGLE_WORDS))
            ),
        )

    return _let(
        F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), ""), hash_shingles
    )


def _shingle_templates(
    docs: DataFrame, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, list[int]]]:
    if (
        not 0 < len(templates) <= MAX_TEMPLATES
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"one scan takes 1 to {MAX_TEMPLATES} templates of {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    templates_df = create_local_df(
        docs.sparkSession, templates, "license string, text string"
    )
    shingled = templates_df.select("license", F.array_distinct(_shingles())).collect()
    if too_short := [name for name, shingles in shingled if not shingles]:
        raise ValueError(
            f"templates need at least {SHINGLE_WORDS} words: {', '.join(too_short)}"
        )
    return shingled


def _candidate_windows(
    docs: DataFrame, scales: Sequence[WindowScale], template_shingles: set[int]
) -> DataFrame:
    """Return the ``shingles``, ``stride`` and start offset (``origin``) of each candidate window.

    Windows that share too few shingles with the union of all templates are pruned before MinHashing.
    This prefilter adds no false negatives and eliminates nearly all ordinary text.
    """
    in_list = ", ".join(f"{shingle}L" for shingle in sorted(template_shingles))
    hits = F.expr(
        f"array_compact(transform(shingles, (shingle, at) -> if(shingle in ({in_list}), at, null)))"
    )
    docs_with_hits = (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.explode(F.array(_shingles())).alias("shingles"))
        .select("doc_id", "shingles", F.explode(F.array(hits)).alias("marks"))
        .filter(F.size("marks") > 0)
    )
    return docs_with_hits.select(
        "doc_id", F.inline(F.concat(*map(_windows_at_scale, scales)))
    )


def _windows_at_scale(scale: WindowScale) -> Column:
    """Return the windows at this scale that contain enough ``marks`` (positions of template shingles)."""
    stride, hits = scale.stride, F.col("marks")

    def get_window_starts(position: Column, i: Column) -> Column:
        last_required = F.get(hits, i + scale.fewest_shared - 1)
        base = position - position % stride
        return F.filter(
            F.array(base - stride, base),
            lambda start: (start >= 0) & (last_required < start + 2 * stride),
        )

    def build_window(start: Column) -> Column:
        shingles = F.slice("shingles", start + 1, 2 * stride)
        return F.struct(
            F.lit(stride).alias("stride"),
            start.alias("origin"),
            shingles.alias("shingles"),
        )

    return F.transform(
        F.array_distinct(F.flatten(F.transform(hits, get_window_starts))), build_window
    )


def _band_keys(shingles_col: str, scales: Sequence[WindowScale]) -> Column:
    """Return one LSH join key per MinHash band. Keys include the stride, so different scales do not match."""
    band_counts = F.create_map(
        *(F.lit(value) for scale in scales for value in (scale.stride, scale.bands))
    )

    def minhash(permutation: Column) -> Column:
        return F.array_min(
            F.transform(shingles_col, lambda shingle: F.xxhash64(shingle, permutation))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            "stride",
            band,
            *(minhash(band * ROWS_PER_BAND + row) for row in range(ROWS_PER_BAND)),
        )

    return F.transform(F.sequence(F.lit(1), band_counts[F.col("stride")]), hash_band)


def _best_matches(candidates: DataFrame, min_containment: float) -> DataFrame:
    shared = F.array_intersect("shingles", "template")
    scored = candidates.withColumn("shared", shared).withColumn(
        "containment", F.size("shared") / F.size("template")
    )

    def get_word_offset(shingle: Column) -> Column:
        return F.col("origin") + F.array_position("shingles", shingle) - 1

    sort_key = F.struct(
        "containment",
        (-get_word_offset(F.try_element_at("shared", F.lit(1)))).alias("earliness"),
        (get_word_offset(F.try_element_at("shared", F.lit(-1))) + SHINGLE_WORDS).alias(
            "end"
        ),
    )
    matches = scored.filter(F.col("containment") >= min_containment)
    best = matches.groupBy("doc_id", "license").agg(F.max(sort_key).alias("best"))
    return best.select(
        "doc_id",
        "license",
        "best.containment",
        (-F.col("best.earliness")).alias("start"),
        "best.end",
    )
