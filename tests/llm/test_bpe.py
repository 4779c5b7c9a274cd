"""Tests for byte-pair encoding with the transducer lexicon."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from supplycast.llm.bpe import get_most_frequent_words
from supplycast.llm.transducer import Transducer, compile_transducer

WORDS = st.text("abé", max_size=4)


def pack_token_ids(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_lookup_matches_compiled_entries(entries, extra_words):
    queries = [*entries, *extra_words]
    is_match, token_ids = Transducer(compile_transducer(entries)).look_up(
        pa.array(queries, pa.string())
    )
    assert is_match.tolist() == [word in entries for word in queries]
    assert token_ids.filter(is_match).to_pylist() == [
        pack_token_ids(entries[word]) for word in queries if word in entries
    ]


def test_transducer_shares_suffix_states():
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ed": 4, "ing": 5}
    entries = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    # One start state, four stem states, three suffix states, one end-of-word state and one final state.
    assert Transducer(compile_transducer(entries)).n_states == 10


@pytest.mark.parametrize("limit", [0, 300, 2_000, 20_000])
def test_lexicon_contains_most_frequent_words(spark, limit):
    word_counts = spark.range(1, 10_001).selectExpr(
        "string(id) AS word", "1000 div id + 1 AS n"
    )
    selected_ids = set(map(int, get_most_frequent_words(word_counts, limit)))
    assert 0.9 * min(limit, 10_000) <= len(selected_ids) <= limit
    excluded_ids = set(range(1, 10_001)) - selected_ids
    assert 1000 // max(selected_ids, default=1) >= 1000 // min(
        excluded_ids, default=10_000
    )
