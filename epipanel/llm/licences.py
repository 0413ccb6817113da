"""Detect each file's licence from its notices, falling back to the nearest ancestor licence file.

A notice is any line or comment block, anywhere in a text, with a keyword such as "licence" or
"permission". A licence file is also compared as a whole and paragraph by paragraph. Notices and
templates are sparse TF-IDF vectors of unigrams and bigrams, compared during the file scan, so no
text is shuffled. Inheritance joins the ancestors of each folder to the folders with a licence
file. These joins are salted to handle skew, since one repository may hold a large share of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from epipanel.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from epipanel.llm.tfidf import TemplateIndex
from epipanel.operators.salting import salted_left_join
from epipanel.storage.workspace import materialise

_LICENCE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights reserved|permission|redistribut|warrant|public domain"
)
_LICENCE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying)(-\w+)?(\.(txt|md|rst))?$"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?){2,}+"
# Better matches sort first.
_MATCH_TYPE = pa.struct(
    {
        "yields": pa.bool_(),
        "distance": pa.float64(),
        "licence": pa.string(),
        "cosine": pa.float64(),
    }
)


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.55,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``licence``, ``cosine`` and ``inherited_from`` for every row.

    ``files`` has ``doc_id``, ``path`` (``/``-separated) and ``text``; ``templates`` are
    (licence, text) pairs. The most similar template is selected if it reaches ``min_cosine``; ties
    are broken by licence name, then licence file name. ``inherited_from`` is the path of the
    licence file, or null if the row matched directly or no licence was found.

    A row with null or empty text can still inherit a licence; one with a null path cannot. Each row
    gets its own result, even if ids or paths are null or duplicated. Other columns are ignored, and
    empty input produces an empty result.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    typed = files.select(
        "doc_id", col("path").cast("string"), col("text").cast("string")
    )
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    scanned = materialise(
        typed.select(
            "doc_id",
            "path",
            F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("folder"),
            _find_best_match(_extract_notices(), templates, min_cosine).alias("match"),
        )
    )
    joined = salted_left_join(scanned, _find_nearest_licence_files(scanned), ["folder"])
    match = coalesce("match", "nearest.match")
    return joined.select(
        "doc_id",
        "path",
        match["licence"].alias("licence"),
        match["cosine"].alias("cosine"),
        when(col("match").isNull(), col("nearest.path")).alias("inherited_from"),
    )


def _extract_notices() -> Column:
    text = col("text")
    empty_array = array().cast("array<string>")
    comment_blocks = regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0)
    passages = concat(split(text, r"\r?\n"), comment_blocks)
    headers = when(
        text.rlike(_LICENCE_KEYWORD_PATTERN),
        F.filter(passages, lambda passage: passage.rlike(_LICENCE_KEYWORD_PATTERN)),
    )
    paragraphs = split(text, r"\n\s*\n")
    licence_passages = when(
        col("path").rlike(_LICENCE_FILE_PATTERN), array_append(paragraphs, text)
    )
    return array_union(
        coalesce(headers, empty_array), coalesce(licence_passages, empty_array)
    )


def _find_best_match(
    notices: Column, templates: Sequence[tuple[str, str]], min_cosine: float
) -> Column:
    licences, template_texts = zip(*templates, strict=True)
    index = TemplateIndex(template_texts)

    def match_notice(notice: bytes) -> list[tuple]:
        # Rounding makes ties independent of the order in which terms are summed.
        cosines = index.cosines(notice.decode(errors="replace"))
        scored = [
            (licences[template], round(cosine, 6))
            for template, cosine in cosines.items()
        ]
        return [
            (name == ALL_RIGHTS_RESERVED, 1 - x, name, x)
            for name, x in scored
            if x >= min_cosine
        ]

    def select_best_matches(rows: pa.Array) -> pa.Array:
        match_cached = cache(match_notice)
        row_matches = (
            chain.from_iterable(map(match_cached, row)) for row in rows.to_pylist()
        )
        return pa.array(
            [min(matches, default=None) for matches in row_matches], _MATCH_TYPE
        )

    return arrow_udf(select_best_matches, from_arrow_type(_MATCH_TYPE))(
        notices.cast("array<binary>")
    )


def _find_nearest_licence_files(scanned: DataFrame) -> DataFrame:
    """Return the match and path of the ``nearest`` licence file in or above each ``folder``."""
    licence_files = scanned.where(
        col("path").rlike(_LICENCE_FILE_PATTERN) & col("match").isNotNull()
    )
    folder_licences = licence_files.groupBy(col("folder").alias("ancestor")).agg(
        F.min(struct("match", "path")).alias("file")
    )
    depths = explode(sequence(lit(0), array_size("folder")))
    folders = scanned.select("folder").distinct().withColumn("depth", depths)
    ancestors = materialise(
        folders.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    )
    matched = salted_left_join(ancestors, folder_licences, ["ancestor"]).where(
        col("file").isNotNull()
    )
    return matched.groupBy("folder").agg(max_by("file", "depth").alias("nearest"))
