"""Benchmark contamination detection using only native DataFrame functions.

A sliding window of an item's size starts at every word of a document. It matches the item if their
exact weighted-shingle similarity reaches a threshold. A multi-index join finds candidates whose
SimHash fingerprints are close to the item's. Similarity does not bound Hamming distance, so
candidates beyond the index radius are found by counting shingle hits, with no false negatives.

Fingerprinting costs O(words * distinct item sizes), so chunks (``stretch``) that cannot contain a
match are pruned: a window with similarity s has benchmark shingles in at least a fraction s of its
positions. This prefilter is not item-specific and never changes the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.binding import let
from ratehouse.llm.columns import long_array, sanitize_text
from ratehouse.llm.selection import exclude_doc_ids
from ratehouse.llm.simhash import (
    BitCounters,
    block_probe_masks,
    block_keys,
    hamming_distance,
)
from ratehouse.operators.joins import broadcast_if_small, null_safe_join
from ratehouse.session import pin

_PAIR_KEYS = ["stretch", "item"]
# Round similarities so that floating-point summation order cannot affect tie-breaking.
_SIMILARITY_DECIMALS = 9
# Maximum radius with two bit flips per block; a third flip makes the index five times as large.
_INDEXED_RADIUS = 11


@dataclass(frozen=True)
class LeakSettings:
    """Matching thresholds. The defaults find every window that reaches ``min_similarity``, ignoring
    case and punctuation. A ``radius`` below 64 also caps the fingerprint Hamming distance.
    """

    radius: int = 64
    shingle_words: int = 3
    min_similarity: float = 0.6

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id`` with the best window's ``similarity``,
    Hamming ``distance`` and 0-based ``first_word``. Ties break by lowest distance, then position.

    Words are lowercased alphanumeric runs; windows are padded with blanks past the document's end.
    A shingle found in n distinct items has weight 1 / (1 + ln n), which downweights shared
    templates. Shingles absent from the compared item have weight 1. Similarity is the weight of the
    shared shingles divided by the weight of all item shingles plus the window's other shingles.

    Null or empty documents and items shorter than one shingle never match.
    Rows with the same ID, including null, are treated as one document or item.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    tokenized = benchmark.select(
        "item_id", word_hashes(sanitize_text("text")).alias("words")
    )
    valid_items = tokenized.filter(F.size("words") >= settings.shingle_words)
    keyed_items = valid_items.withColumn("item", F.xxhash64("words"))
    unique_items = keyed_items.groupBy("item", "words").agg(
        F.min("item_id").alias("item_id")
    )
    items = pin(_with_weighted_shingles(unique_items, settings))
    # Safe to collect: n distinct sizes require at least n * n / 2 benchmark words.
    sizes = sorted(row.size for row in items.select("size").distinct().collect())
    sizes = sizes or [settings.shingle_words]

    doc_chunks = pin(_find_candidate_chunks(texts, items, sizes, settings))
    chunks = pin(
        _repartition_for_parallelism(
            doc_chunks.select("stretch", "hits", "words").distinct()
        )
    )
    counters = BitCounters(2 * sizes[-1])
    windows = _fingerprint_windows(chunks, sizes, counters, settings)
    targets = pin(_fingerprint_items(items, counters))
    pairs = _find_candidate_pairs(chunks, items, settings)
    occurrences = pin(_find_shingle_occurrences(pairs, chunks, items, settings))
    candidates = _match_within_index_radius(windows, targets, settings)
    if settings.radius > _INDEXED_RADIUS:
        dense_windows = _find_dense_windows(occurrences, targets, sizes[-1], settings)
        candidates = candidates.unionByName(
            _match_beyond_index_radius(dense_windows, chunks, counters, settings)
        )
    matches = _verify_candidates(candidates, occurrences, settings)

    first_word = (F.col("start") + F.col("best.offset")).alias("first_word")
    best_match = F.min(F.struct("best.shortfall", "best.distance", first_word)).alias(
        "best"
    )
    doc_matches = null_safe_join(
        doc_chunks.select("doc_id", "start", "stretch"), matches, ["stretch"], "inner"
    )
    return (
        null_safe_join(
            doc_matches,
            keyed_items.select("item", "item_id").distinct(),
            ["item"],
            "inner",
        )
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .withColumn("similarity", -F.col("best.shortfall"))
        .select("doc_id", "item_id", "similarity", "best.distance", "best.first_word")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving all other rows unchanged."""
    return exclude_doc_ids(docs, find_leaks(docs, benchmark, settings))


def with_item_lines(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Return each item plus its lines of at least ``min_words`` words, under the same ``item_id``.

    This allows detecting partial items in documents that have had lines removed.
    """
    text = sanitize_text("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.size(_words(line)) >= min_words
    )
    return benchmark.select(
        "item_id", F.explode(F.array_union(F.array(text), lines)).alias("text")
    )


def word_hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda word: F.xxhash64(word))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column, width: int) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.transform(
        starts, lambda pos: F.xxhash64(*(words[pos + i] for i in range(width)))
    )


def _shingle_at_position(settings: LeakSettings) -> list[Column]:
    """Return the ``words`` of the shingle starting at index ``at``, with nulls past the end."""
    return [
        F.get("words", F.col("at") + offset) for offset in range(settings.shingle_words)
    ]


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy data that AQE would coalesce into too few tasks."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _similarity_lower_bound(settings: LeakSettings) -> float:
    """Return a strict lower bound on similarities that round to ``min_similarity``."""
    return settings.min_similarity - 10**-_SIMILARITY_DECIMALS


def _has_enough_hits(size: Column, settings: LeakSettings) -> Column:
    return F.col("hits") / (
        size - settings.shingle_words + 1
    ) >= _similarity_lower_bound(settings)


def _with_weighted_shingles(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Add each item's ``size`` in words and its distinct ``weighted`` shingles."""
    shingles = F.array_distinct(_shingles(F.col("words"), settings.shingle_words))
    item_shingles = items.select(
        "item", "item_id", F.explode(shingles).alias("shingle")
    )
    item_count = F.count_distinct(F.struct("item_id"))
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + F.ln(item_count))).alias("weight")
    )
    weighted = F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
        "weighted"
    )
    per_item = (
        null_safe_join(item_shingles, weights, ["shingle"])
        .groupBy("item")
        .agg(weighted)
    )
    return items.join(per_item, "item").withColumn("size", F.size("words"))


def _find_candidate_chunks(
    texts: DataFrame, items: DataFrame, sizes: list[int], settings: LeakSettings
) -> DataFrame:
    """Return the ``words`` of each chunk with enough benchmark shingle ``hits`` for a match.

    The stride is the longest item's size and chunks are two strides long, so a chunk fully contains
    every window that starts in its first half. Identical chunks share the same ``stretch`` key.
    """
    stride = sizes[-1]
    item_shingles = items.select(
        F.explode("weighted.shingle").alias("shingle")
    ).distinct()
    shingle = F.xxhash64(*map(F.xxhash64, _shingle_at_position(settings)))
    chunk_start = F.col("at") - F.col("at") % stride
    candidate_docs = pin(
        texts.withColumn("words", _words(sanitize_text("text")))
        .select(
            "doc_id",
            "text_hash",
            "words",
            F.posexplode_outer("words").alias("at", "word"),
        )
        .select("doc_id", "text_hash", "at", shingle.alias("shingle"))
        .join(
            broadcast_if_small(item_shingles, item_shingles.count()),
            "shingle",
            "left_semi",
        )
        .withColumn("start", F.explode(F.array(chunk_start, chunk_start - stride)))
        .filter(F.col("start") >= 0)
        .groupBy("doc_id", "text_hash", "start")
        .agg(F.count("*").alias("hits"))
        .filter(_has_enough_hits(F.lit(sizes[0]), settings))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "hits")).alias("spots"))
    )
    n_chunks = candidate_docs.agg(F.zeroifnull(F.sum(F.size("spots")))).first()[0]
    return (
        null_safe_join(
            texts,
            broadcast_if_small(candidate_docs, n_chunks),
            ["doc_id", "text_hash"],
            "inner",
        )
        .select("doc_id", "spots", word_hashes(sanitize_text("text")).alias("words"))
        .select("doc_id", "words", F.inline("spots"))
        .withColumn("words", F.slice("words", F.col("start") + 1, 2 * stride))
        .withColumn("stretch", F.xxhash64("words", "hits"))
    )


def _fingerprint_windows(
    chunks: DataFrame, sizes: list[int], counters: BitCounters, settings: LeakSettings
) -> DataFrame:
    """Compute a window ``fingerprint`` for each ``size`` and ``offset`` in each chunk."""
    all_sizes = long_array(sizes).cast("array<int>")
    return (
        chunks.select(
            "stretch",
            counters.running_totals(F.col("words")).alias("totals"),
            F.filter(all_sizes, lambda n: _has_enough_hits(n, settings)).alias("sizes"),
            F.slice("words", 1, sizes[-1]).alias("first_words"),
        )
        .select("*", F.posexplode_outer("first_words").alias("offset", "word"))
        .select("stretch", "totals", "offset", F.explode_outer("sizes").alias("size"))
        .transform(_with_fingerprint, counters)
        .select("stretch", "offset", "size", "fingerprint")
    )


def _with_fingerprint(windows: DataFrame, counters: BitCounters) -> DataFrame:
    """Add the ``fingerprint`` of the ``size`` words at ``offset``, using the running ``totals``.

    If a window extends past the end of the document, only the words present contribute.
    """
    offset = F.col("offset")
    end = F.least(offset + F.col("size"), F.size("totals") - 1)
    fingerprint = counters.fingerprint(
        F.col("before"), F.col("after"), F.col("present")
    )
    return (
        windows.withColumns(
            {"before": F.get("totals", offset), "after": F.get("totals", end)}
        )
        .withColumn("present", end - offset)
        .withColumn("fingerprint", fingerprint)
    )


def _fingerprint_items(items: DataFrame, counters: BitCounters) -> DataFrame:
    """Return each item's ``size`` and target fingerprint (``wanted``)."""
    size = F.col("size")
    fingerprint = let(
        counters.running_totals(F.col("words")),
        lambda totals: counters.fingerprint(totals[0], totals[size], size),
    )
    return items.select("item", "size", fingerprint.alias("wanted"))


def _match_within_index_radius(
    windows: DataFrame, targets: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Match windows to same-size items within the configured radius, capped at the index radius."""
    size = F.col("size")
    fingerprint = F.col("fingerprint")
    target_fingerprint = F.col("wanted")
    radius = min(settings.radius, _INDEXED_RADIUS)
    index = pin(
        targets.withColumn("key", F.explode(block_keys(target_fingerprint, size)))
        .withColumn("flip", F.explode(block_probe_masks(radius)))
        .select("item", "wanted", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
    )
    return (
        windows.withColumn("key", F.explode(block_keys(fingerprint, size)))
        .join(broadcast_if_small(index, index.count()), "key")
        .withColumn("distance", hamming_distance(fingerprint, target_fingerprint))
        .select("stretch", "offset", "item", "size", "distance")
        .filter(F.col("distance") <= radius)
        .distinct()
    )


def _match_beyond_index_radius(
    dense_windows: DataFrame,
    chunks: DataFrame,
    counters: BitCounters,
    settings: LeakSettings,
) -> DataFrame:
    """Return the ``dense_windows`` within the configured radius but beyond the index radius."""
    return (
        _repartition_for_parallelism(
            null_safe_join(dense_windows, chunks, ["stretch"], "inner")
        )
        .withColumn("totals", counters.running_totals(F.col("words")))
        .select(
            *_PAIR_KEYS,
            "size",
            "wanted",
            "totals",
            F.explode_outer("offsets").alias("offset")
        )
        .transform(_with_fingerprint, counters)
        .withColumn("distance", hamming_distance(F.col("fingerprint"), F.col("wanted")))
        .select("stretch", "offset", "item", "size", "distance")
        # Pin first, or the filter would inline the fingerprint expression, too large for codegen.
        .transform(pin)
        .filter(F.col("distance").between(_INDEXED_RADIUS + 1, settings.radius))
    )


def _find_candidate_pairs(
    chunks: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return the chunk-item pairs that share a rare shingle, a necessary condition for a match.

    This prefix filter skips an item's most common shingles, whose combined weight is too low for a
    match, so a shared template does not pair a chunk with every item that uses it.
    """
    by_weight = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative_share = F.sum("weight").over(by_weight) / F.sum("weight").over(
        Window.partitionBy("item")
    )
    rare_shingles = pin(
        items.select("item", F.inline("weighted"))
        .withColumn("share", cumulative_share)
        .filter(F.col("share") >= _similarity_lower_bound(settings))
        .select("item", "shingle")
    )
    return (
        chunks.select(
            "stretch", "words", F.posexplode_outer("words").alias("at", "word")
        )
        .select("stretch", F.xxhash64(*_shingle_at_position(settings)).alias("shingle"))
        .join(broadcast_if_small(rare_shingles, rare_shingles.count()), "shingle")
        .select(_PAIR_KEYS)
        .distinct()
    )


def _find_dense_windows(
    occurrences: DataFrame, targets: DataFrame, stride: int, settings: LeakSettings
) -> DataFrame:
    """Return, per chunk and item, the window ``offsets`` below ``stride`` with enough shingle hits.

    With h hits in p positions, similarity is at most min(h / p, h / (item weight + p - h)).
    """
    n_positions = F.col("size") - settings.shingle_words + 1
    threshold = _similarity_lower_bound(settings)
    min_hits = threshold * F.greatest(
        n_positions, (F.col("item_weight") + n_positions) / (1 + threshold)
    )

    def get_offsets_for_first_hit(pos: Column, index: Column) -> Column:
        last_required_pos = F.get("used", index + F.col("needed") - 1)
        first = F.greatest(
            F.lit(0), F.get("used", index - 1) + 1, last_required_pos - n_positions + 1
        )
        last = F.least(pos, F.lit(stride - 1))
        return F.when(
            last_required_pos.isNotNull() & (first <= last), F.sequence(first, last)
        )

    return (
        null_safe_join(
            occurrences, broadcast_if_small(targets, targets.count()), ["item"], "inner"
        )
        .withColumn("used", F.col("uses.at"))
        .withColumn("needed", F.greatest(F.ceil(min_hits).cast("int"), F.lit(1)))
        .withColumn(
            "offsets",
            F.flatten(F.array_compact(F.transform("used", get_offsets_for_first_hit))),
        )
        .select(*_PAIR_KEYS, "size", "wanted", "offsets")
        .filter(F.size("offsets") > 0)
    )


def _verify_candidates(
    candidates: DataFrame, occurrences: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return the ``best`` candidate window per chunk and item, if it reaches ``min_similarity``."""
    n_positions = F.col("size") - settings.shingle_words + 1

    def score_window(window: Column) -> Column:
        offset = window["offset"]

        def add_distinct_weight(acc: Column, hit: Column) -> Column:
            return F.when(hit["previous"] >= offset, acc).otherwise(acc + hit["weight"])

        def compute_similarity(hits: Column) -> Column:
            shared_weight = F.aggregate(hits, F.lit(0.0), add_distinct_weight)
            return F.round(
                shared_weight / (F.col("item_weight") + n_positions - F.size(hits)),
                _SIMILARITY_DECIMALS,
            )

        window_hits = F.filter(
            "uses", lambda hit: hit["at"].between(offset, offset + n_positions - 1)
        )
        tiebreakers = (window[name].alias(name) for name in ("distance", "offset"))
        return F.struct(
            (-let(window_hits, compute_similarity)).alias("shortfall"), *tiebreakers
        )

    windows = pin(
        candidates.groupBy(*_PAIR_KEYS, "size").agg(
            F.collect_list(F.struct("distance", "offset")).alias("windows")
        )
    )
    joined = windows.join(occurrences, _PAIR_KEYS)
    best_match = F.array_min(F.transform("windows", score_window)).alias("best")
    scored = pin(_repartition_for_parallelism(joined).select(*_PAIR_KEYS, best_match))
    return scored.filter(-F.col("best.shortfall") >= settings.min_similarity)


def _find_shingle_occurrences(
    pairs: DataFrame, chunks: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return the total ``item_weight`` and item shingle occurrences (``uses``) per chunk-item pair.
    Each occurrence has its position (``at``), ``previous`` position and ``weight``."""
    item_weight = F.aggregate(
        "weighted.weight", F.lit(0.0), lambda acc, weight: acc + weight
    )
    weights = items.select("item", "weighted", item_weight.alias("item_weight")).select(
        "item", "item_weight", F.inline("weighted")
    )
    shingles = (
        pairs.join(chunks, "stretch")
        .select(*_PAIR_KEYS, "words", F.posexplode_outer("words").alias("at", "word"))
        .select(
            *_PAIR_KEYS,
            "at",
            F.xxhash64(*_shingle_at_position(settings)).alias("shingle")
        )
    )
    window_spec = Window.partitionBy(*_PAIR_KEYS).orderBy("shingle", "at")
    is_repeat = F.lag("shingle").over(window_spec) == F.col("shingle")
    return (
        null_safe_join(
            shingles,
            broadcast_if_small(weights, weights.count()),
            ["item", "shingle"],
            "inner",
        )
        .withColumn("previous", F.when(is_repeat, F.lag("at").over(window_spec)))
        .groupBy(*_PAIR_KEYS, "item_weight")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "previous", "weight"))).alias(
                "uses"
            )
        )
    )
