"""Benchmark contamination detection with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles with their offsets, ordered by ascending corpus
frequency. A matching document must contain all n of them, so the prefix length is n - n + 1 = 1 and only
the rarest shingle is joined. Its offset gives the candidate start position of the window, which is
checked against the document length and then verified by an exact word comparison.

The corpus is shingled once. A Bloom filter, whose size is independent of the benchmark, drops nearly all
shingles that are not in the benchmark before anything is written or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from shopledger.llm.steps import (
    adaptive_join,
    run_and_materialize,
    filter_documents_by_key,
    row_key,
    salted_join,
)
from shopledger.scratch import materialize

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHINGLE_WORDS = 4
# Filter size in 64-bit words. Gives a false positive rate of about 1% for five million benchmark shingles.
_BLOOM_FILTER_WORDS = 1 << 20


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Measure the overlap of each row of ``documents`` (doc_id, text) with ``benchmark`` (item_id, text).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns doc_id,
    ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids`` (the matched items, sorted)
    and ``contaminated`` (``n_hit`` is positive and at least ``threshold_pct`` percent of ``n_words``).

    Null text has no words. Items with a null id produce hits but are not listed, and duplicate items are listed
    once. Each row is evaluated on its own text, regardless of doc_id. Other columns are ignored. Long texts are
    not truncated. An empty corpus returns no rows, and an empty benchmark produces no hits.
    """
    overlap = _compute_overlap(documents, benchmark, window_words, threshold_pct)
    return overlap.select("row.doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, preserving all columns."""
    contaminated = _compute_overlap(
        documents, benchmark, window_words, threshold_pct
    ).where("contaminated")
    return filter_documents_by_key(documents, contaminated.select("row"), "left_anti")


def _compute_overlap(
    documents: DataFrame, benchmark: DataFrame, window_words: int, threshold_pct: int
) -> DataFrame:
    texts = documents.select("doc_id", "text")

    def compute_metrics() -> DataFrame:
        item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
        windows = materialize(
            item_windows.select("window", "passage", "length").distinct()
        )
        tokens = materialize(_hash_window_shingles(windows))
        corpus_shingles = materialize(_scan_corpus(texts, tokens))
        occurrences = corpus_shingles.where("passes")
        hits = materialize(
            _verify_candidates(texts, _find_candidates(occurrences, tokens), windows)
        )
        item_hits = adaptive_join(
            hits.select("row", "window").distinct(),
            item_windows.select("window", "item_id"),
            "window",
        )
        matched_items = item_hits.groupBy("row").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        coverage = hits.groupBy("row").agg(
            _count_covered_positions(collect_set(struct("start", "length"))).alias(
                "n_hit"
            )
        )
        doc_stats = salted_join(
            corpus_shingles.where("is_first"),
            coverage.join(matched_items, "row"),
            "row",
        )
        n_hit = coalesce("n_hit", lit(0)).cast("bigint")
        return doc_stats.select(
            "row",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
        )

    return run_and_materialize(documents.sparkSession, compute_metrics)


def _tokenize(text_col: str) -> Column:
    """Split text into words. One ``translate`` lowercases A-Z and maps separators to spaces, avoiding a slow regex."""
    replacements = _ASCII_UPPERCASE.lower() + " " * len(_SEPARATORS)
    normalized = translate(
        coalesce(text_col, lit("")), _ASCII_UPPERCASE + _SEPARATORS, replacements
    )
    return array_remove(split(normalized, " "), "")


def _shingles(words: Column, width: int) -> Column:
    """Build a struct of the ``width`` words starting at each position, null-padded past the end."""
    return arrays_zip(
        *(
            F.slice(words, offset + 1, size(words)).alias(f"word{offset}")
            for offset in range(width)
        )
    )


def _hash_shingle(shingle: Column, width: int) -> Column:
    """Hash the first ``width`` words of a shingle. Null words do not affect the hash."""
    return xxhash64(*(shingle[f"word{offset}"] for offset in range(width)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's sliding windows with their text (``passage``), word count and 128-bit hash key."""
    items = benchmark.select("item_id", _tokenize("text").alias("words")).where(
        size("words") > 0
    )
    length = least(size("words"), lit(window_words))
    starts = sequence(lit(1), size("words") - length + 1)
    passages = transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )
    windows = items.select(
        "item_id", length.alias("length"), explode(passages).alias("passage")
    )
    return windows.distinct().withColumn("window", unhex(md5("passage")))


def _hash_window_shingles(windows: DataFrame) -> DataFrame:
    """Return each window's hashed shingles with their offset and width. A short window yields a single shingle."""
    shingles = posexplode(_shingles(split("passage", " "), _SHINGLE_WORDS)).alias(
        "offset", "shingle"
    )
    exploded = windows.select(
        "window",
        "length",
        least("length", lit(_SHINGLE_WORDS)).alias("width"),
        shingles,
    )
    full_shingles = exploded.where(col("offset") + col("width") <= col("length"))
    return full_shingles.withColumn(
        "token", _hash_shingle(col("shingle"), _SHINGLE_WORDS)
    ).drop("shingle")


def _scan_corpus(texts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Shingle the corpus in one pass, keeping Bloom filter matches and the first shingle of each row."""
    widths = sorted(
        width for (width,) in tokens.select("width").distinct().collect()
    ) or [1]
    tokenized = texts.select(row_key().alias("row"), _tokenize("text").alias("words"))
    shingles = posexplode_outer(_shingles(col("words"), widths[-1])).alias(
        "position", "shingle"
    )
    exploded = tokenized.select(
        "row", size("words").cast("bigint").alias("n_words"), shingles
    )
    stack_args = [
        arg
        for width in widths
        for arg in (lit(width), _hash_shingle(col("shingle"), width))
    ]
    hashed = exploded.select(
        "row",
        "n_words",
        "position",
        stack(lit(len(widths)), *stack_args).alias("width", "token"),
    )
    is_first = (coalesce("position", lit(0)) == 0) & (col("width") == widths[0])
    flagged = (
        _with_bloom_filter_flag(hashed, tokens)
        .withColumn("is_first", is_first)
        .drop("width")
    )
    return flagged.where(col("passes") | col("is_first"))


def _with_bloom_filter_flag(shingles: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add a ``passes`` flag by probing a Bloom filter of ``tokens`` (a table of 64-bit words, four bits per token)."""
    word_index = pmod("token", lit(_BLOOM_FILTER_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
            for shift in (34, 40, 46, 52)
        )
    )
    bloom_filter = tokens.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    probed = shingles.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    return probed.withColumn("passes", col("bits").bitwiseAND(mask) == mask).drop(
        "word", "bits"
    )


def _find_candidates(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find candidate ``start`` positions where a window's prefix shingle matches and the window fits in the document."""
    frequencies = materialize(
        occurrences.groupBy("token").agg(count("*").alias("frequency"))
    )
    sort_key = struct(
        coalesce("frequency", lit(0)).alias("frequency"), "token", "offset"
    )
    rarest = (
        adaptive_join(tokens, frequencies, "token")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("prefix"))
    )
    prefixes = materialize(
        rarest.select("window", "length", "prefix.*").where(col("frequency") > 0)
    )
    joined = adaptive_join(occurrences, prefixes, "token", "inner").withColumn(
        "start", col("position") - col("offset")
    )
    is_long_enough = col("n_words") >= col("length")
    is_in_bounds = col("start").between(0, col("n_words") - col("length"))
    return joined.where(is_long_enough & is_in_bounds).select("row", "window", "start")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Keep the candidates that match their window exactly. Only documents with candidates are tokenized again."""
    candidates = materialize(candidates.distinct())
    candidate = struct("window", "start", "length", "passage")
    candidates_by_doc = (
        adaptive_join(candidates, windows, "window", "inner")
        .groupBy("row")
        .agg(collect_list(candidate).alias("all"))
    )
    candidate_docs = filter_documents_by_key(
        texts, candidates.select("row"), "left_semi"
    ).select(row_key().alias("row"), "text")

    def filter_exact_matches(words: Column) -> Column:
        return F.filter(
            "all",
            lambda c: array_join(F.slice(words, c["start"] + 1, c["length"]), " ")
            == c["passage"],
        )

    # Bind the words to a lambda argument so the text is tokenized once rather than per candidate.
    matches = transform(array(_tokenize("text")), filter_exact_matches)[0]
    return (
        candidate_docs.dropDuplicates(["row"])
        .join(candidates_by_doc, "row")
        .select("row", inline(matches))
        .drop("passage")
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one (start, length) span."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["start"] + span["length"])
        return struct(
            (acc["n"] + end - greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    return aggregate(
        sort_array(spans), struct(lit(0).alias("n"), lit(0).alias("end")), merge_span
    )["n"]
