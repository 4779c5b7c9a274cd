"""Word shingle hashing, shared by both kinds of document fingerprint."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so that shingle hashes can be reproduced in SQL.
SEED = 42


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield, per text, the XXH64 hashes of all space-joined shingles of ``shingle_words`` words, including duplicates.

    A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer words produces one shingle,
    and a text with no words produces none.
    """
    for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
