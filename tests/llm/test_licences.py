"""Tests for licence scanning, using dense TF-IDF reference vectors and a synthetic file tree."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from epipanel.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from epipanel.llm.licences import scan_licences
from epipanel.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, with_clashing_columns
from tests.support import assert_same_rows

LONGEST_TEMPLATES = {
    licence: text for licence, text in sorted(TEMPLATES, key=lambda pair: len(pair[1]))
}
MIT_FILE = f"Copyright (c) 2001 A. Nobody\n\n{LONGEST_TEMPLATES['MIT']}\n\nNothing else applies."


def make_files_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, path string, text string")
    )


def count_terms(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter([*words, *pairwise(words)])


DOCUMENT_FREQUENCIES = Counter(
    term for _, text in TEMPLATES for term in count_terms(text)
)


def unit_vector(text):
    weights = {
        term: (1 + math.log(count))
        * (1 + math.log((1 + len(TEMPLATES)) / (1 + DOCUMENT_FREQUENCIES[term])))
        for term, count in count_terms(text).items()
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def test_cosine_similarity_matches_dense_reference(spark):
    rng = random.Random(13)
    notices = [
        " ".join(["License:", *apply_random_edits(rng, text.split(), num_edits)])
        for licence, text in TEMPLATES
        for num_edits in (0, 2, 4)
        if licence != ALL_RIGHTS_RESERVED
    ]
    result_df = scan_licences(
        make_files_df(spark, [(n, None, text) for n, text in enumerate(notices)])
    )
    for row, notice in zip(sorted(result_df.collect()), notices, strict=True):
        vector = unit_vector(notice)
        neg_cosine, licence = min(
            (
                -round(
                    sum(
                        vector.get(term, 0) * w for term, w in unit_vector(text).items()
                    ),
                    6,
                ),
                name,
            )
            for name, text in TEMPLATES
        )
        expected = (
            (licence, pytest.approx(-neg_cosine))
            if -neg_cosine >= 0.55
            else (None, None)
        )
        assert (row.licence, row.cosine) == expected


def test_file_uses_own_licence_or_inherits_from_nearest_ancestor(spark):
    header = "".join(
        f"// {line}\n"
        for line in re.findall(r".{1,60}(?: |$)", LONGEST_TEMPLATES["GPL-2.0"])
    )
    cases = [
        ("a/LICENSE", MIT_FILE, "MIT", None),
        ("a/main.c", "int main;", "MIT", "a/LICENSE"),
        (
            "/a/./deep//er/x.c",
            "We need a driving licence for the lorry.",
            "MIT",
            "a/LICENSE",
        ),
        ("a/own.c", f"All rights reserved.\n{header}int x;", "GPL-2.0", None),
        (
            "a/late.txt",
            "filler\n" * 100_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            None,
        ),
        ("a/vendor/COPYING.txt", LONGEST_TEMPLATES["ISC"], "ISC", None),
        ("a/vendor/Licence-2", LONGEST_TEMPLATES["Apache-2.0"], "Apache-2.0", None),
        ("a/vendor/lib/y.c", "", "Apache-2.0", "a/vendor/Licence-2"),
        ("a/unclear/LICENSE", "Ask us.", "MIT", "a/LICENSE"),
        (
            "a/wordy/LICENSE",
            "so on " * 100_000 + f"\n\n{LONGEST_TEMPLATES['ISC']}",
            "ISC",
            None,
        ),
        ("a/licensed.py", "All rights reserved.", ALL_RIGHTS_RESERVED, None),
        ("ab/other.c", "int y;", None, None),
        (None, "Released under the MIT License.", "MIT", None),
        (None, None, None, None),
        ("", "", None, None),
        *(("a/odd", text, "MIT", "a/LICENSE") for text in EDGE_CASE_TEXTS),
    ]
    result_df = scan_licences(
        make_files_df(spark, [(None, path, text) for path, text, *_ in cases * 2])
    )
    assert_same_rows(
        result_df.select("path", "licence", "inherited_from"),
        [(path, *expected) for path, _, *expected in cases * 2],
    )


def test_spdx_tags_and_unnamed_bsd_headers_are_recognised(spark):
    def make_header(licence):
        text = LONGEST_TEMPLATES[licence].replace("the copyright holder", "Nobody Ltd")
        lines = [
            "Copyright 2001 Nobody Ltd",
            "All rights reserved.",
            *textwrap.wrap(text),
        ]
        return "".join(f" * {line}\n" for line in lines)

    cases = [(make_header(name), name) for name in ("BSD-2-Clause", "BSD-3-Clause")]
    tags = {name: name for name in LONGEST_TEMPLATES if name != ALL_RIGHTS_RESERVED}
    tags |= {"GPL-2.0-only": "GPL-2.0", "LGPL-3.0-or-later": "LGPL-3.0", "Zlib": None}
    cases += [
        (f"// SPDX-License-Identifier: {tag}\nint x;", name)
        for tag, name in tags.items()
    ]
    result_df = scan_licences(
        make_files_df(spark, [(n, "x.c", text) for n, (text, _) in enumerate(cases)])
    )
    assert [row.licence for row in sorted(result_df.collect())] == [
        name for _, name in cases
    ]


def test_files_in_large_directory_inherit_root_licence(spark):
    rows = [(0, "LICENSE", MIT_FILE), *((n, f"x/{n}", None) for n in range(1, 9000))]
    assert_same_rows(
        scan_licences(make_files_df(spark, rows)).groupBy("licence").count(),
        [("MIT", 9000)],
    )


def test_empty_table(spark):
    assert scan_licences(make_files_df(spark, [])).collect() == []
