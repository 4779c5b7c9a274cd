"""Byte-pair encoding (BPE) with end-of-word suffixes, using a precompiled lexicon of frequent words.

Word counts are computed on the cluster. The most frequent words are encoded once and compiled with their
token ids into a minimal finite-state transducer (FST), which all workers on a host share as a memory-mapped
file. Encoding a word is then an FST lookup, with a fallback to the standard BPE merge algorithm. Token ids
match the ``tokenizers`` library regardless of which words are in the lexicon.

Token ids are stored as binary values of packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplycast.errors import InputError, SettingError
from supplycast.llm.batches import (
    WordCache,
    sizes_to_offsets,
    concat_segments,
    flatten_bytes,
    map_slices,
    broadcast_by_value,
    iter_slices,
    aggregate_batch_counts,
)
from supplycast.llm.chunks import cut
from supplycast.llm.frames import sanitize_text
from supplycast.llm.tokenizer_files import (
    BYTE_ALPHABET,
    PLAIN_LETTERS,
    added_tokens_are_chunk_safe,
    decode_byte_level,
    read_tokenizer,
)
from supplycast.llm.transducer import Transducer, compile_transducer
from supplycast.sources.storage import Storage, materialize, new_staging_path, release

LEXICON_WORDS = 100_000
MAX_LEXICON_WORDS = 250_000

# Longer words are excluded from the lexicon so that its state ids fit in 24 bits.
MAX_LEXICON_WORD_BYTES = 64

# Required tokenizer config: NFC-normalise, lowercase, then split into words, digits and punctuation runs.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Vocabulary:
    """Tokens, merges and pre-tokenization rules parsed from a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        token_to_id = config["model"].get("vocab")
        if not (
            model["type"] == "BPE"
            and model["end_of_word_suffix"]
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and config["decoder"] is None
            and added_tokens_are_chunk_safe(config)
            and not any(token["normalized"] for token in config["added_tokens"])
        ):
            raise InputError(
                "The tokenizer is no lower-case, byte-level BPE with word ends."
            )
        eow_suffix = model["end_of_word_suffix"]
        self._word_rules = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._inner, self._last = (
            [token_to_id[char + suffix] for char in BYTE_ALPHABET]
            for suffix in ("", eow_suffix)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (token_to_id[a], token_to_id[b]): (rank, token_to_id[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        token_texts = (
            token and token.removesuffix(eow_suffix) + "Ġ" * token.endswith(eow_suffix)
            for token in self.tokens.to_pylist()
        )
        self._spellings = pa.array(
            [
                f"{t} ".encode() if t in self._special else t and decode_byte_level(t)
                for t in token_texts
            ]
        )

    @cached_property
    def _split(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._word_rules)

        def iter_words(chunk: str) -> Iterator[str]:
            for part in self._special_pattern.split(chunk):
                if part in self._special:
                    yield part
                else:
                    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                        tokenizer.normalizer.normalize_str(part)
                    )
                    yield from (
                        decode_byte_level(word).decode() for word, _ in pre_tokens
                    )

        return WordCache(
            lambda chunks: [list(iter_words(chunk)) for chunk in chunks],
            capacity=100_000,
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalised words, treating each special token as a separate word."""
        trimmed = pc.ascii_ltrim_whitespace(chunks)
        is_plain = pc.match_substring_regex(trimmed, f"^[{PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        plain_words = pa.ListArray.from_arrays(
            np.arange(is_plain.sum() + 1, dtype=np.int32),
            pc.utf8_lower(trimmed.filter(is_plain)),
        )
        return _interleave(
            is_plain,
            plain_words,
            pa.array(self._split(trimmed.filter(~is_plain)), plain_words.type),
        )

    def merged(self, word: str) -> list[int]:
        """Encode a word by repeatedly merging the best-ranked adjacent pair, leftmost first, until no merge applies."""
        if word in self._special:
            return [self._special[word]]
        data, merges = word.encode(), self._merges
        ids = [*map(self._inner.__getitem__, data[:-1]), self._last[data[-1]], None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (*merges[pair], pos, pair)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            _, merged_id, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if (ids[pos], ids[right]) == pair:
                ids[pos], ids[right], next_pos[pos] = merged_id, None, next_pos[right]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if (
                        left >= 0
                        and (pair := (ids[left], ids[next_pos[left]])) in merges
                    ):
                        heapq.heappush(heap, (*merges[pair], left, pair))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, encoded: pa.Array, readable: bool) -> pa.Array:
        """Decode each id sequence to space-separated tokens or, if ``readable``, to the underlying text bytes."""
        data, byte_offsets = flatten_bytes(encoded)
        if (byte_offsets % 4).any():
            raise ValueError("Token ids must take four bytes each.")
        tokens = (self._spellings if readable else self.tokens).take(
            np.minimum(data.view("<u4"), len(self.tokens) - 1)
        )
        token_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[byte_offsets // 4]
        token_lists = pa.LargeListArray.from_arrays(token_offsets, tokens.drop_null())
        return pc.binary_join(token_lists, b"" if readable else " ")


def _interleave(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, lexicon_file: str) -> None:
        self.vocabulary = vocabulary
        self._lexicon_file = lexicon_file

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer(
            np.asarray(np.memmap(SparkFiles.get(self._lexicon_file), "<u4", mode="r"))
        )

    @cached_property
    def _merge(self) -> WordCache:
        encode_word = self.vocabulary.merged
        return WordCache(
            lambda words: [
                struct.pack(f"<{len(ids)}I", *ids) for ids in map(encode_word, words)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = cut(texts)
        words = self.vocabulary.words(chunks.distinct)
        dict_encoded = words.flatten().dictionary_encode()
        in_lexicon, ids = self._lexicon.look_up(dict_encoded.dictionary)
        fallback_ids = pa.array(
            self._merge(dict_encoded.dictionary.filter(~in_lexicon)), pa.binary()
        )
        ids_by_word = _interleave(
            in_lexicon, ids.filter(in_lexicon), fallback_ids
        ).take(dict_encoded.indices)
        return concat_segments(
            concat_segments(ids_by_word, words.offsets.to_numpy()).take(chunks.index),
            chunks.bounds,
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.vocabulary.decode(ids, False)], ["ids", "decoded"]
        )


def count_words(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Return each normalised ``word`` with its occurrence count ``n`` across all texts."""
    broadcast_vocab = broadcast_by_value(docs.sparkSession, vocabulary)

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for chunks in map(cut, iter_slices(batch["text"])):
            words = broadcast_vocab.value.words(chunks.distinct)
            counts = np.repeat(
                np.bincount(chunks.index), words.value_lengths().to_numpy()
            )
            yield pa.table({"word": words.flatten(), "n": counts})

    return aggregate_batch_counts(
        docs.select(sanitize_text(text_col).alias("text")), count_batch, "word string"
    )


def get_most_frequent_words(counts: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` words with the highest count ``n``, breaking ties at the cutoff by hash.

    The cutoff comes from a histogram of counts, which has at most √(2N) rows for N word occurrences.
    This avoids a distributed sort and collects only about ``limit`` words to the driver.
    """
    materialized = materialize(counts)
    remaining = limit
    predicate = F.lit(True)
    for n, num_words in sorted(
        materialized.groupBy("n").count().collect(), reverse=True
    ):
        if num_words > remaining:
            predicate = F.expr(
                f"n > {n} OR n = {n} AND pmod(xxhash64(word), {num_words}) < {remaining}"
            )
            break
        remaining -= num_words
    top_words = (
        materialized.filter(predicate)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    release(materialized)
    return top_words["word"][:limit].to_pylist()


class BpeCodec:
    """Builds shuffle-free encode and decode column expressions for a vocabulary and lexicon.

    Null and empty texts encode to an empty id sequence, and null ids decode like an empty sequence. Special
    token strings encode to their token ids. Rows are processed independently, so duplicates get identical
    results. Texts are never truncated, and empty input produces empty output.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, lexicon: np.ndarray
    ) -> None:
        path = f"{new_staging_path(spark, 'lexicon')}.fst"
        storage = Storage(spark)
        storage.write_bytes(path, lexicon.tobytes())
        storage.discard_at_exit(path)
        spark.sparkContext.addFile(storage.qualified(path))
        self._encoder = broadcast_by_value(
            spark, _Encoder(vocabulary, path.rpartition("/")[2])
        )

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        text_col: str = "text",
        lexicon_words: int = LEXICON_WORDS,
    ) -> BpeCodec:
        """Build a codec that precompiles up to ``lexicon_words`` top words of ``docs``. The choice never affects ids."""
        if not 0 <= lexicon_words <= MAX_LEXICON_WORDS:
            raise SettingError(
                f"lexicon_words must lie between 0 and {MAX_LEXICON_WORDS}, not {lexicon_words}."
            )
        vocabulary = Vocabulary(read_tokenizer(docs.sparkSession, tokenizer_file))
        counts = count_words(docs, vocabulary, text_col).filter(
            F.octet_length("word") <= MAX_LEXICON_WORD_BYTES
        )
        top_words = get_most_frequent_words(counts, lexicon_words)
        return cls(
            docs.sparkSession,
            vocabulary,
            compile_transducer({w: vocabulary.merged(w) for w in top_words}),
        )

    def encode(self, text: str | Column) -> Column:
        """Encode the full text to token ids without adding special tokens."""
        encoder = self._encoder
        return map_slices(
            sanitize_text(text), lambda texts: encoder.value.encode(texts), "binary"
        )

    def decode(self, ids: str | Column, readable: bool = False) -> Column:
        """Decode ids to space-separated tokens, matching ``tokenizers``. Unknown ids are skipped.

        If ``readable`` is set, reassemble the tokens into space-separated normalised words instead.
        """
        encoder = self._encoder
        non_null_ids = F.coalesce(ids, F.lit(b""))
        return_type = "binary" if readable else "string"
        decoded = map_slices(
            non_null_ids,
            lambda encoded: encoder.value.vocabulary.decode(encoded, readable),
            return_type,
        )
        return F.rtrim(sanitize_text(decoded)) if readable else decoded

    def round_trip(self, text: str | Column) -> Column:
        """Encode and decode a text in one pass, returning a struct of ``ids`` and ``decoded``."""
        encoder = self._encoder
        return map_slices(
            sanitize_text(text),
            lambda texts: encoder.value.round_trip(texts),
            "ids binary, decoded string",
        )
