"""Allowing and blocking pages by host and path, with built-in functions alone.

A URL is expanded into the expressions that a rule could be: a suffix of its host followed by a
prefix of its path. These are equi-joined to the rules on the first four bytes of their SHA-256
digests, and a match is then confirmed on the whole digest.

A rule has a ``host``, a ``path`` and a ``verdict`` of ``allow`` or ``block``. It fits its host and
all subdomains if the URL's path starts with its own. The longest rule wins, then the one with the
longer host, then ``block``. A null path is empty and fits every path. Rules without host or verdict
are ignored, any other verdict is an error, and repeated rules count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    flatten,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from epipanel.llm.columns import ascii_lower
from epipanel.operators.joins import MAX_BROADCAST_KEYS

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_BROADCAST_BYTES = 32 * 1024**2


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    max_broadcast_rules: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the winning ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z in lower case and any
    port kept; the path runs on to a ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. Where no rule fits, ``rule`` is null and the verdict is ``default``.

    There is one row per distinct ``page_id`` and ``url``, nulls included. Other columns are ignored
    and an empty table gives an empty result. Above ``max_broadcast_rules`` nothing is broadcast.
    """
    listed = _hash_rules(rules, prefix_bytes)
    path_length = length("rule_path")
    is_folder = col("rule_path").endswith("/")
    shape = listed.agg(
        F.count("*").alias("rules"),
        F.sum(octet_length("standing.rule") + 128).alias("bytes"),
        collect_set(size(split("rule_host", r"\."))).alias("labels"),
        collect_set(when(is_folder, path_length)).alias("folder_lengths"),
        collect_set(when(~is_folder, path_length)).alias("other_lengths"),
        count_if(~col("standing.verdict").isin(ALLOW, BLOCK)).alias("invalid"),
    ).first()
    if shape.invalid or default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is either '{ALLOW}' or '{BLOCK}'")

    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = _build_lookup_expressions(
        shape.labels, shape.folder_lengths, shape.other_lengths
    )
    expanded = parsed.select(
        "*", posexplode_outer(expressions).alias("place", "expression")
    )
    probes = _with_digest(expanded, col("expression"), prefix_bytes).drop("expression")
    listed = listed.select("prefix", col("digest").alias("rule_digest"), "standing")
    if (
        shape.rules <= max_broadcast_rules
        and (shape.bytes or 0) <= _MAX_BROADCAST_BYTES
    ):
        listed = broadcast(listed)
    elif shape.rules <= max_broadcast_rules:
        # The prefixes alone are small enough, and leave about one row per page to be shuffled.
        prefixes = listed.select("prefix", lit(True).alias("suspect")).distinct()
        screened = probes.join(broadcast(prefixes), "prefix", "left")
        probes = screened.filter(col("suspect") | (coalesce("place", lit(0)) == 0))

    confirmed = when(col("digest") == col("rule_digest"), col("standing"))
    matches = probes.join(listed, "prefix", "left")
    judged = matches.groupBy(parsed.columns).agg(F.max(confirmed).alias("winner"))
    verdict = coalesce("winner.verdict", lit(default))
    return judged.select(*parsed.columns, "winner.rule", verdict.alias("verdict"))


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows whose verdict is ``allow``, unchanged and as often as they came."""
    blocked = evaluate_url_rules(pages, rules, default).filter(col("verdict") == BLOCK)
    keys = blocked.select(struct("page_id", "url").alias("page"))
    return pages.join(
        keys, struct(pages["page_id"], pages["url"]) == keys["page"], "left_anti"
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return the usable rules with their digests and a ``standing`` that sorts by precedence."""
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    standing = struct(
        length(rule).alias("length"),
        length(host).alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    # Any other path fits no URL, and would read as part of the host.
    rooted = (path == "") | path.startswith("/")
    usable = rules.filter((host != "") & rooted & col("verdict").isNotNull())
    parts = usable.select(host, path, standing).toDF(
        "rule_host", "rule_path", "standing"
    )
    return _with_digest(parts, col("standing.rule"), prefix_bytes)


def _with_digest(frame: DataFrame, text: Column, prefix_bytes: int) -> DataFrame:
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, -10).cast("long")
    return frame.withColumn("digest", unhex(sha2(text, 256))).withColumn(
        "prefix", prefix
    )


def _build_lookup_expressions(
    labels: list[int], folder_lengths: list[int], other_lengths: list[int]
) -> Column:
    """Combine the host's suffixes and the path's prefixes, of the lengths that rules have."""
    host, path = col("host"), col("path")

    def numbers(values: list[int]) -> Column:
        return lit(sorted(values)).cast("array<int>")

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", host, lit("."), -count)

    hosts = array_distinct(transform(numbers(labels), last_labels))
    lengths = array_union(
        F.filter(numbers(folder_lengths), lambda n: substring(path, n, 1) == "/"),
        F.filter(numbers(other_lengths), lambda n: n <= length(path)),
    )

    def with_paths(suffix: Column) -> Column:
        return transform(lengths, lambda n: concat(suffix, substring(path, 1, n)))

    return flatten(transform(hosts, with_paths))
