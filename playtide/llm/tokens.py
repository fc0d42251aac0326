"""Tokenize documents and split their token ids into pieces of bounded length."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from playtide.llm import arrays
from playtide.llm.documents import text_or_empty
from playtide.llm.sharing import Shared

_BATCH_BYTES = 8 << 20
_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 1024
# Used to detect whether a tokenizer's ids depend on the whitespace between words.
_PROBE_TEXT = " It's a test,  twice:\n\tnaïve 12 words.\r\n\x0b\x0cEnd "


class _TextEncoder:
    """Encodes each text in full. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        ids = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(ids), arrays.sizes_to_bounds(
            [len(text_ids) for text_ids in ids]
        )


class _WordEncoder(_TextEncoder):
    """Encodes and caches each distinct word. Requires a tokenizer that ignores whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        # Words never contain a newline, so it can delimit words that are encoded in one call.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._separator = tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _learn(self, words: pa.Array) -> None:
        chunks = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids("\n".join([*chunk.to_pylist(), ""])) for chunk in chunks]
        )
        ends = np.flatnonzero(ids == self._separator)
        bounds = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
        word_ids = pa.ListArray.from_arrays(bounds, np.delete(ids, ends))
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays([self._word_ids, word_ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        while self._words.nbytes + self._word_ids.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        # Build the hash table on the batch's vocabulary, which is smaller than the cache.
        cache_hits = pc.index_in(self._words, words.dictionary)
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        if len(cache_misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            self._learn(words.dictionary.take(cache_misses))
        ids = self._word_ids.take(cache_idx).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.take(
            word_lists.offsets
        ).to_numpy().astype(np.int64)


def _build_encoder(tokenizer_json: bytes) -> _TextEncoder:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
    )
    ignores_whitespace = text_ids == [
        token_id for word_ids in ids_per_word for token_id in word_ids
    ]
    return (_WordEncoder if ignores_whitespace else _TextEncoder)(tokenizer)


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: _TextEncoder,
    max_tokens: int,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id)
        n_tokens = np.diff(bounds) + 1
        n_pieces = -(-n_tokens // max_tokens)
        rows = arrays.sizes_to_segment_ids(n_pieces)
        piece_idx = arrays.concat_ranges(0, n_pieces)
        lengths = np.minimum(n_tokens[rows] - piece_idx * max_tokens, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_tokens,
                "length": lengths,
                "token_ids": arrays.to_binary(
                    ids.astype("<u4"), arrays.sizes_to_bounds(lengths)
                ),
            }
        )


def tokenize_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, token_ids)`` rows.

    ``eos_id`` is appended to each document. Only documents longer than ``max_tokens`` are
    split, into full pieces and a remainder. ``start`` is the piece's token offset in the
    document, and ``token_ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_file`` is a ``tokenizers`` library file and is only read on the driver.

    A null or empty text produces one piece containing only ``eos_id``. Each row is tokenized
    independently, even if its ``doc_id`` is null or duplicated. Other columns are dropped.
    """
    encoder = Shared(
        documents.sparkSession, _build_encoder, Path(tokenizer_file).read_bytes()
    )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        lambda batches: _split_into_pieces(batches, encoder.get(), max_tokens, eos_id),
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
