"""Finding and removing benchmark passages in training text, with built-in functions alone.

The benchmark's n-grams are normalised and hashed, and the hashes are broadcast. Every window of
every document is looked up there while the documents are scanned. Only the hits go on, to be
compared word for word with the n-grams, so a hash collision can't flag a document.

A word is a run of ASCII letters and digits and of any other characters than ASCII, with A-Z in
lower case. An item gives each run of ``window_words`` words; a shorter item gives all its words as
one window. A null text has no words. Items without id or words are ignored, and repeated items
count once. With an empty benchmark all documents are clean; no documents give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from epipanel.llm.columns import ascii_lower, select_id_and_text, named
from epipanel.operators.joins import MAX_BROADCAST_KEYS
from epipanel.storage.workspace import materialise

# All of ASCII but letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_MAX_BROADCAST_BYTES = 32 * 1024**2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_hashes: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Report on each document against a ``benchmark`` of ``item_id`` and ``text``.

    The columns are ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (the positions, from 0, of
    words inside any occurrence of a window) and ``item_ids`` (as sorted strings). Repeated rows
    give one row; different texts under one id, or under null, each give their own. Other columns
    are ignored. Above ``max_broadcast_hashes`` n-grams, windows are joined by a shuffle instead.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    grams = materialise(_build_benchmark_ngrams(benchmark, window_words))
    row_bytes = (
        octet_length("gram") + octet_length(array_join("item_ids", " " * 16)) + 64
    )
    count, size, widths = grams.agg(
        F.count("*"), F.sum(row_bytes), collect_set("width")
    ).first()

    texts = select_id_and_text(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), _words()
    )
    windows = _explode_windows(texts, sorted(widths) or [window_words])
    # A document's first window goes on even if it is clean, to carry the number of words.
    is_first = col("start") == 0
    if count <= max_broadcast_hashes:
        hashes = grams.select("hash", lit(True).alias("listed")).distinct()
        looked_up = windows.join(broadcast(hashes), "hash", "left")
        windows = looked_up.filter(is_first | col("listed"))
        grams = broadcast(grams) if (size or 0) <= _MAX_BROADCAST_BYTES else grams
    suspects = windows.select(
        "doc_id",
        "text_hash",
        F.size("words").alias("n_words"),
        "start",
        "width",
        _ngram_text(),
    )
    verified = suspects.join(grams.select("gram", "item_ids"), "gram", "left")
    is_hit = col("item_ids").isNotNull()
    span = when(is_hit, sequence("start", col("start") + col("width") - 1))
    return (
        verified.filter(is_first | is_hit)
        .groupBy("doc_id", "text_hash", col("n_words").cast("long").alias("n_words"))
        .agg(
            _collect_array_union(span).alias("hit_words"),
            _collect_array_union(col("item_ids")).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows that hold no benchmark window, unchanged and as often as they came."""
    hits, same_document = _prepare_contamination_join(docs, benchmark, window_words)
    return docs.join(hits, same_document, "left_anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return all rows with each hit word, and the separators after it, cut out of ``text``."""
    packed = docs.select(
        "doc_id", "text", struct(*map(named, docs.columns)).alias("row")
    )
    hits, same_document = _prepare_contamination_join(packed, benchmark, window_words)

    def without_hits(words: Column) -> Column:
        kept = array_except(sequence(lit(0), F.size(words) - 1), "hit_words")
        return array_join(transform(kept, lambda place: words[place]), "")

    lead = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    # As the argument of a lambda the words are extracted once, not once for each that is kept.
    cut = concat(lead, transform(array(words), without_hits)[0])
    text = when(col("hit_words").isNull(), col("text")).otherwise(cut)
    joined = packed.join(hits, same_document, "left")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _prepare_contamination_join(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, Column]:
    """Return the contaminated documents and the condition that joins them to ``docs``."""
    report = find_contamination(docs, benchmark, window_words).filter(
        F.size("hit_words") > 0
    )
    hits = materialise(report.select("doc_id", "text_hash", "hit_words"))
    same_text = xxhash64(docs["text"]) == hits["text_hash"]
    return hits, docs["doc_id"].eqNullSafe(hits["doc_id"]) & same_text


def _words() -> Column:
    lowered = ascii_lower(coalesce("text", lit("")))
    return regexp_extract_all(lowered, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window of the benchmark with the items that have it."""
    items = benchmark.select(col("item_id").cast("string"), _words()).dropna(
        subset="item_id"
    )
    windows = _explode_windows(items, range(1, window_words + 1))
    own = windows.filter(col("width") == least(F.size("words"), lit(window_words)))
    return own.groupBy("hash", "width", _ngram_text()).agg(
        collect_set("item_id").alias("item_ids")
    )


def _explode_windows(texts: DataFrame, widths: list[int] | range) -> DataFrame:
    """Add a row with ``start``, ``width`` and ``hash`` per window, and always those at word 0."""
    start, length = col("start"), F.size("words")
    starts = sequence(lit(0), greatest(length - widths[0], lit(0)))
    placed = texts.withColumn("start", explode(starts))
    width = lit(widths[0]) if len(widths) == 1 else explode(lit(list(widths)))
    hashes = [
        when(col("width") == n, xxhash64(*(get("words", start + k) for k in range(n))))
        for n in widths
    ]
    sized = placed.withColumn("width", width)
    fitting = sized.filter((start == 0) | (start + col("width") <= length))
    return fitting.withColumn("hash", coalesce(*hashes))


def _ngram_text() -> Column:
    """Return a window's words as one text, or null if the document ends before the window does."""
    words = F.slice("words", col("start") + 1, col("width"))
    return when(col("width") <= F.size("words"), array_join(words, " ")).alias("gram")


def _collect_array_union(lists: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(lists))))
