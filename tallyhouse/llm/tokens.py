"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.errors import MissingInputError
from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.corpus import text_or_empty

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_ENTRIES = 600_000
_SLICE_BYTES = 1 << 22
_CHUNKS_PER_RUN = 512

# Byte-level BPE never merges whitespace with a preceding visible character, or punctuation with
# a letter.
_SPACES, _SIGNS = " \n", ".,!?;:#$%&*"


class Encoder:
    """Caching encoder that produces the same token IDs as a `tokenizers` JSON config.

    Plain byte-level BPE encodes words independently, and most words in a corpus repeat, so their
    IDs are cached. Other tokenizers encode each text in full without caching.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return one row of token IDs per text, without adding special tokens."""
        if self._token_bytes is None:
            rows = [self._encode_apart([text]) for text in texts.to_pylist()]
            return Ragged(
                np.concatenate(rows),
                arrays.sizes_to_offsets([len(row) for row in rows]),
            )
        data = Ragged.of_bytes(texts)
        is_boundary = _is_safe_cut(data.values)
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _split_at_offsets(data, boundaries).dictionary_encode()
        ids = Ragged.of_bytes(self._ids_of(chunks.dictionary).take(chunks.indices))
        offsets = ids.offsets[np.searchsorted(boundaries, data.offsets)]
        return Ragged(ids.values.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHE_ENTRIES:
            # Evict the newest quarter of the cache, since frequent chunks tend to appear first.
            for _ in range(len(self._known) - _MAX_CACHE_ENTRIES * 3 // 4):
                self._known.popitem()
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, chunks)), pa.large_binary())
        is_cache_miss = cached_ids.is_null()
        new_ids = self._learn(Ragged.of_bytes(distinct_chunks.filter(is_cache_miss)))
        self._known.update(
            zip(
                chunks[np.asarray(is_cache_miss)],
                new_ids.to_numpy(zero_copy_only=False),
            )
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _learn(self, chunks: Ragged) -> pa.Array:
        """Encode concatenated chunks, which is twice as fast, then split the IDs by byte offset."""
        is_run_boundary = ~_is_safe_cut(chunks.values)[chunks.offsets]
        is_run_boundary[::_CHUNKS_PER_RUN] = True
        ids = self._encode_apart(
            _split_at_offsets(chunks, chunks.offsets[is_run_boundary]).to_pylist()
        )
        token_starts = arrays.sizes_to_offsets(self._token_bytes[ids])
        return Ragged(ids, np.searchsorted(token_starts, chunks.offsets)).to_bytes()

    def _encode_apart(self, texts: list[str]) -> np.ndarray:
        options = dict(is_pretokenized=True, add_special_tokens=False)
        return np.array(
            self._tokenizer.encode_batch_fast([texts], **options)[0].ids, ID_TYPE
        )


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Only a document's first piece may be
    shorter than `capacity`, so its ending is trained on with full context. A null or empty text
    yields only `end_id`. Null document IDs and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows. The tokenizer file is read on the driver, by default
    from the TOKENIZER_DIR directory.
    """
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("name a tokenizer file, or set TOKENIZER_DIR")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": path.read_text(encoding="utf-8")}
    )
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_tokenize_batches, tokenizer_broadcast, capacity, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token ID, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    is_plain_bpe = (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            set(token["content"]) & set(_SPACES + _SIGNS) for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _is_safe_cut(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets (0 to `len(data)`) where splitting preserves byte-level tokens."""

    def is_in(values: np.ndarray, chars: str) -> np.ndarray:
        table = bytes(byte in chars.encode() for byte in range(256))
        return np.frombuffer(values.tobytes().translate(table), bool)

    lead = data[:-2]
    before = data[1:-1]
    after = data[2:]
    # All two-byte UTF-8 whitespace characters have the lead byte 0xC2.
    is_visible = ((before > 0x20) & (before < 0x7F)) | ((lead > 0xC2) & (lead < 0xE0))
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[2:-1] = is_visible & is_in(after, _SPACES)
    is_safe[2:-1] |= is_in(before, ascii_letters) & is_in(after, _SIGNS)
    return is_safe


def _split_at_offsets(data: Ragged, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data.values))
    )


def _tokenize_batches(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["json"])
    encoder = shared.value["encoder"]
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        encoded = encoder.encode(batch["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        lengths = encoded.sizes + 1
        piece_counts = -(-lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = arrays.concat_ranges(0, piece_counts)
        ends = (
            lengths[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": Ragged(ids, arrays.sizes_to_offsets(ends - starts))
                .to_bytes()
                .cast(pa.binary()),
            }
        )
