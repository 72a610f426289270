"""Benchmark contamination detection using winnowing, implemented with Spark SQL functions only.

Both the corpus and the benchmark keep the minimum k-gram hash of every ``window`` consecutive words (Schleimer et
al., 2003). Identical windows select the same k-gram, so every shared window yields a common fingerprint, although
only about two in seven word positions enter the join. Each seed match is extended to its surrounding windows, which
are verified by SHA-256 digest. The search scans the texts once and never shuffles them, regardless of benchmark size.

Array columns are built in separate steps and exploded with the ``outer`` generators. This stops the optimizer from
inlining their expressions into lambdas and inferred filters, where they would be recomputed for every element.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from skillmarket.llm.batches import sanitize_text
from skillmarket.llm.joins import TEXT_KEY, join_on_text_key, select_keyed_texts
from skillmarket.llm.lookups import join_lookup
from skillmarket.llm.text import ascii_lower, merge_spans
from skillmarket.sources.scratch import materialize, working_tables

# Matches a word in lowercased text: a run of a-z, digits and non-ASCII characters.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Each k-gram is packed into one integer, with its hash in the high bits and its inverted position in these low bits,
# so the minimum breaks hash ties by rightmost position. No string is long enough to contain more words than this.
_POSITIONS = 2**30 - 1


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD), 0).alias("words")


def _map_sliding_windows(
    array_col: str, length: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(elements, position)`` to each sliding window of ``length`` elements in an array column."""
    heads = F.slice(array_col, 1, greatest(size(array_col) - (length - 1), lit(0)))
    offsets = range(1, length)
    return transform(
        heads,
        lambda head, i: func(
            [head, *(get(array_col, i + offset) for offset in offsets)], i
        ),
    )


def _hash_k_grams(span: int, k: int) -> Column:
    """Hash the k-grams of ``words``, including ``span`` in the hash so that each window length hashes differently."""
    return _map_sliding_windows(
        "words",
        k,
        lambda words, i: xxhash64(lit(span), *words).bitwiseOR(_POSITIONS) - i,
    )


def _fingerprints(
    df: DataFrame, spans: list[int], k: int, *keep_cols: str
) -> DataFrame:
    """Winnow ``words`` for each window length in ``spans``, returning each ``fingerprint`` and its ``position``.

    ``pick`` is the fingerprint's index within its input row. Rows without fingerprints are kept, with null values.
    """
    hashed_df = df.select(
        *keep_cols,
        *[_hash_k_grams(span, min(k, span)).alias(f"grams_{span}") for span in spans],
    )
    window_minima = [
        (
            _map_sliding_windows(
                f"grams_{span}", span - k + 1, lambda grams, _: least(*grams)
            )
            if span > k
            else f"grams_{span}"
        )
        for span in spans
    ]
    winnowed_df = hashed_df.select(
        *keep_cols, array_distinct(concat(*window_minima)).alias("grams")
    )
    grams_df = winnowed_df.select(
        *keep_cols, posexplode_outer("grams").alias("pick", "gram")
    )
    position = bitwise_not("gram").bitwiseAND(_POSITIONS).cast("int").alias("position")
    return grams_df.select(
        *keep_cols,
        "pick",
        col("gram").bitwiseOR(_POSITIONS).alias("fingerprint"),
        position,
    )


def _explode_window_digests(min_start: Column, max_start: Column) -> Column:
    """Generate a ``start`` and ``digest`` row for each ``span``-word window starting in ``[min_start, max_start]``."""

    def hash_window(start: Column) -> Column:
        phrase = array_join(F.slice("words", start + 1, col("span")), " ")
        return struct(start.alias("start"), unhex(sha2(phrase, 256)).alias("digest"))

    starts = F.filter(
        sequence(min_start, max_start),
        lambda start: start + col("span") <= size("words"),
    )
    return inline(transform(starts, hash_window))


def _find_seed_matches(
    docs: DataFrame, items_df: DataFrame, spans: list[int], k: int
) -> DataFrame:
    """Find fingerprints shared by a text and a benchmark item, with the item's ``span`` and the text's ``n_words``.

    Each seed includes the context ``words`` needed to extend it, which avoids rereading the text. The context starts
    at ``offset``, and ``position`` is relative to it. A text without seeds gets one row with a null ``span``.
    """
    span_dfs = (
        _fingerprints(items_df.filter(col("span") == span), [span], k, "span")
        for span in spans
    )
    lookup_df = materialize(
        reduce(DataFrame.union, span_dfs).select("fingerprint", "span").distinct(),
        "item-prints",
    )
    probes_df = _fingerprints(
        select_keyed_texts(docs).select(*TEXT_KEY, _extract_words("text")),
        spans,
        k,
        *TEXT_KEY,
        "words",
    )
    max_lookback = max(spans[-1] - k, 0)
    offset = greatest(col("position") - max_lookback, lit(0))
    # Avoid lambdas so these stay in the lookup's generated code, which does not copy the words for each fingerprint.
    seed_cols = (
        size("words").cast("bigint").alias("n_words"),
        offset.alias("offset"),
        (col("position") - offset).alias("position"),
        F.slice("words", offset + 1, max_lookback + spans[-1]).alias("words"),
    )
    return join_lookup(
        probes_df,
        lookup_df,
        "fingerprint",
        *TEXT_KEY,
        *seed_cols,
        always=coalesce("pick", lit(0)) == 0,
    )


def _verify_seed_matches(seeds_df: DataFrame, items_df: DataFrame, k: int) -> DataFrame:
    """Verify the windows around each seed by digest, returning ``start``, ``end`` and ``item_id`` for each match."""
    windows_df = items_df.select(
        "item_id", _explode_window_digests(lit(0), size("words") - col("span"))
    )
    windows_df = materialize(
        windows_df.select("digest", "item_id").distinct(), "item-windows"
    )
    min_start = greatest(col("position") - greatest(col("span") - k, lit(0)), lit(0))
    candidates_df = seeds_df.dropna(subset="span").select(
        *TEXT_KEY, "offset", "span", _explode_window_digests(min_start, col("position"))
    )
    start = col("offset") + col("start")
    return join_lookup(
        candidates_df,
        windows_df,
        "digest",
        *TEXT_KEY,
        start.alias("start"),
        (start + col("span")).alias("end"),
    )


def _aggregate_per_text(df: DataFrame) -> DataFrame:
    """Aggregate word count (``n_words``) rows and verified match rows into one row per text."""
    per_text_df = df.groupBy(*TEXT_KEY).agg(
        F.max("n_words").alias("n_words"),
        collect_set(when(col("start").isNotNull(), struct("start", "end"))).alias(
            "runs"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    bounds_df = per_text_df.withColumns(
        {"starts": sort_array("runs.start"), "ends": sort_array("runs.end")}
    )
    hit_spans = merge_spans(col("starts"), col("ends")).alias("hit_spans")
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return bounds_df.select(*TEXT_KEY, "n_words", hit_spans, "item_ids").withColumn(
        "n_hit", n_hit
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5
) -> DataFrame:
    """Return a materialized table of ``TEXT_KEY`` and the ``mark_contamination`` columns, with one row per text."""
    with working_tables() as retain:
        items_df = benchmark.select("item_id", _extract_words(sanitize_text())).filter(
            size("words") > 0
        )
        items_df = materialize(
            items_df.withColumn("span", least(size("words"), lit(window))), "items"
        )
        spans = sorted(items_df.agg(collect_set("span")).first()[0]) or [window]
        seeds_df = materialize(_find_seed_matches(docs, items_df, spans, k), "seeds")
        lengths_df = seeds_df.select(*TEXT_KEY, "n_words")
        matches_df = _verify_seed_matches(seeds_df, items_df, k)
        return retain(
            materialize(
                _aggregate_per_text(
                    lengths_df.unionByName(matches_df, allowMissingColumns=True)
                ),
                "overlap",
            )
        )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5
) -> DataFrame:
    """Add the benchmark overlap columns ``n_words``, ``hit_spans``, ``n_hit`` and ``item_ids`` to ``docs``.

    A window is any ``window`` consecutive words of an item's ``text``, or the whole item if it is shorter.
    ``hit_spans`` covers every word inside a matching window, and ``n_hit`` counts those words. Spans use zero-based
    word offsets with an exclusive ``end``. Matching ignores ASCII case and ASCII punctuation. ``k`` is the k-gram
    size in words and only affects performance.

    Null or empty texts and items have no words, and texts may have any length. ``item_ids`` lists every item that
    shares a window with the text; an item with a null ``item_id`` produces hits but is not listed. Each row is
    evaluated on its own text, so null IDs, duplicate IDs and duplicate rows pass through. Empty ``docs`` produces no
    rows, and an empty benchmark produces no hits. Other columns are preserved unless an output column has the same
    name and replaces them.
    """
    return join_on_text_key(docs, benchmark_overlap(docs, benchmark, window, k))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5
) -> DataFrame:
    """Drop rows in which ``mark_contamination`` finds a hit, leaving the remaining rows unchanged."""
    contaminated_df = benchmark_overlap(docs, benchmark, window, k).filter(
        col("n_hit") > 0
    )
    return join_on_text_key(docs, contaminated_df.select(*TEXT_KEY), "left_anti")
