"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import random
import sys
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    PrefixTable,
    apply_edits,
    decode_ids,
    encode_texts,
)
from epipanel.llm.pieces import get_tokenizer_path
from epipanel.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids

RANKS_PATH = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
RANK_FILE = Path(RANKS_PATH).read_bytes()
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, RANK_FILE.splitlines())
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
CODEC = Codec(RANK_FILE)

TEXTS = (
    st.text(" \n\t\u00a0\u0085\u2003\u3000\x1c.,'stlheT×é漢1🙂", max_size=40)
    | st.text()
)
many_examples = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@many_examples
@given(st.lists(TEXTS, max_size=3))
def test_encoding_matches_tiktoken(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert CODEC.decode(ids).to_pylist() == [text.encode() for text in texts]


@many_examples
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencoding(prefix, old, new, suffix):
    ids = REFERENCE_ENCODING.encode_ordinary(prefix + old + suffix)
    start = len(prefix.encode())
    edited_ids = CODEC.edit(ids, start, start + len(old.encode()), new.encode())
    assert edited_ids == REFERENCE_ENCODING.encode_ordinary(prefix + new + suffix)


def test_pretokenization_matches_tiktoken_for_all_letters_and_numbers():
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a contraction only after a letter, a number or whitespace.
    texts = [f"{character}'s" for character in characters]
    actual = CODEC.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != REFERENCE_ENCODING.encode_ordinary(text)
    ] == []


def test_invalid_utf8_round_trips():
    data = [b"caf\xe9's \xff\xfe x\xf0\x9f", b"\xed\xa0\x80"]
    assert CODEC.decode(CODEC.encode(pa.array(data))).to_pylist() == data


def test_appending_byte_by_byte_encodes_every_prefix():
    word = "".join(random.Random(4).choices("theinaor", k=400))
    table = PrefixTable(RANKS)
    for end, letter in enumerate(word, 1):
        table.append(letter.encode())
        assert table.ids() == REFERENCE_ENCODING.encode_ordinary(word[:end])


def test_dataframe_with_edge_case_rows_round_trips(spark):
    rows = (
        assign_ids([*EDGE_CASE_TEXTS, "Very long text. " * 200_000])
        + [(None, "x"), (99, "twice")] * 2
    )
    encoded_df = encode_texts(make_corpus(spark, rows), RANKS_PATH, with_decoded=True)
    expected = [
        (n, REFERENCE_ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert sorted(map(tuple, encoded_df.collect()), key=str) == sorted(
        expected, key=str
    )
    decoded = map(tuple, decode_ids(encoded_df, RANKS_PATH).collect())
    assert sorted(decoded, key=str) == sorted(
        ((n, data) for n, _, data in expected), key=str
    )


def test_edits_with_null_fields(spark):
    ids = REFERENCE_ENCODING.encode_ordinary("the cat sat")
    edits = [(ids, 4, 7, "mouse"), (ids, None, None, "isfied"), (ids, 3, 99, None)]
    edits += [(ids, 0, None, "ba"), (None, 5, 9, "new")]
    schema = "doc_id long, ids array<int>, start int, end int, replacement string"
    edits_df = create_small_dataframe(
        spark, [(n, *edit) for n, edit in enumerate(edits)], schema
    )
    expected_texts = [
        "the mouse sat",
        "the cat satisfied",
        "the",
        "bathe cat sat",
        "new",
    ]
    actual = [row.ids for row in sorted(apply_edits(edits_df, RANKS_PATH).collect())]
    assert actual == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in expected_texts
    ]
    assert decode_ids(edits_df.filter("ids is null"), RANKS_PATH).first().decoded == b""


def test_empty_table(spark):
    assert (
        decode_ids(
            encode_texts(make_corpus(spark, []), RANKS_PATH), RANKS_PATH
        ).collect()
        == []
    )
