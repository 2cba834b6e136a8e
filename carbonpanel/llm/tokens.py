"""Tokenize documents and split them into pieces that fit the training sequence length."""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from carbonpanel.llm.columns import null_to_empty

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT_ID = 0
BYTES_AT_ONCE = 12 * 2**20

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE tokenizer under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most `max_tokens` tokens.

    The output columns are `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, if `with_ids` is
    set, `ids`. The checksum is the CRC32 of the token IDs as little-endian 32-bit integers.

    Each text is encoded in full with a `tokenizers` file, without adding special tokens, and
    `end_id` is appended. Only documents longer than `max_tokens` are split. The first piece holds
    the remainder, so all later pieces are full. Null or empty text yields just `end_id`. Duplicate
    rows yield duplicate pieces, null document IDs are preserved, and other columns are dropped.
    """
    # Broadcast the vocabulary (a few megabytes) so executors don't need access to the file.
    encoder_broadcast = documents.sparkSession.sparkContext.broadcast(
        _load_encoder_fields(tokenizer_file or default_tokenizer_file())
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*encoder_broadcast.value)
        for batch in batches:
            for chunk in _split_batch_by_bytes(batch):
                ids, end_offsets = encoder.encode(chunk["text"], end_id)
                yield _build_pieces_batch(
                    chunk["doc_id"], ids, end_offsets, max_tokens, with_ids
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(
        documents["doc_id"].cast("long"), null_to_empty("text").alias("text")
    ).mapInArrow(tokenize_partition, schema + ", ids array<int>" * with_ids)


@dataclass
class _Encoder:
    """Wraps a tokenizer's JSON (`description`) and, if available, a faster equivalent `encoding`."""

    description: str
    encoding: Encoding | None = None
    token_bytes: np.ndarray | None = None

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if self.encoding:
            # tiktoken fails on runs of ~1M whitespace characters, so fall back to `tokenizers`.
            with suppress(ValueError):
                return _encode_by_word(self.encoding, self.token_bytes, texts, end_id)
        return _encode_by_text(self.tokenizer, texts, end_id)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@cache
def _load_encoder_fields(tokenizer_file: str) -> tuple:
    """Load the `_Encoder` fields as values that executors can deserialize without this library."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_bpe(Tokenizer.from_str(tokenizer_json), config):
        return (tokenizer_json,)

    # Byte-level vocabularies store printable bytes as is and remap the rest starting at U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted({*range(0x100)} - {*printable_bytes}), start=0x100)
    )
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    added_tokens[f"<{uuid.uuid4().hex}>"] = (
        max([*ranks.values(), *added_tokens.values()]) + 1
    )
    token_bytes = np.zeros(max(added_tokens.values()) + 1, np.int32)
    token_bytes[[*ranks.values()]] = [len(token) for token in ranks]
    token_bytes[[*added_tokens.values()]] = [
        len(token.encode()) for token in added_tokens
    ]
    encoding = Encoding(
        tokenizer_file,
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    return tokenizer_json, encoding, token_bytes


def _is_plain_byte_bpe(tokenizer: Tokenizer, config: dict) -> bool:
    """Check that words are encoded independently and token ID order matches the merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or (model.get("type"), pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ):
        return False
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ranks = [model["vocab"][token] for token in merged_tokens]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
        and all(token.split() == [token] for token in added_tokens)
        and not any(
            token in other
            for token in added_tokens
            for other in added_tokens
            if token != other
        )
        and len(model["vocab"].keys() - added_tokens) == 0x100 + len(merged_tokens)
        and ranks == sorted(ranks)
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


def _split_batch_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by row into chunks that exceed `BYTES_AT_ONCE` by at most one text."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    _, starts = np.unique(
        (np.cumsum(sizes) - sizes) // BYTES_AT_ONCE, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _encode_by_text(
    tokenizer: Tokenizer, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs, with `end_id` after each text, and their end offsets."""
    encoded = [
        np.array(
            [*tokenizer.encode(text.as_py(), add_special_tokens=False).ids, end_id],
            "<u4",
        )
        for text in texts
    ]
    return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])


def _encode_by_word(
    encoding: Encoding, token_bytes: np.ndarray, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word only once. Equivalent to `_encode_by_text`, but much faster.

    Texts are joined with the encoding's last token, a random separator that no text contains.
    """
    separator_id = len(token_bytes) - 1
    separator = encoding.decode_single_token_bytes(separator_id)
    words = _split_at_word_boundaries(
        separator.join([*texts.cast(pa.binary()).to_pylist(), b""])
    )
    words = words.dictionary_encode()

    _, offsets_buffer, data_buffer = words.dictionary.buffers()
    word_ends = np.frombuffer(offsets_buffer, np.int32, len(words.dictionary) + 1)
    ids = encoding.encode_to_numpy(
        str(data_buffer[: word_ends[-1]], "utf-8"),
        allowed_special="all",
        disallowed_special=(),
    )
    token_offsets = np.searchsorted(
        np.cumsum(token_bytes[ids], dtype=np.int32), word_ends, "right"
    )
    encoded = _binary_array(ids.astype("<u4"), 4 * token_offsets).take(words.indices)

    ids = np.frombuffer(
        encoded.buffers()[2], "<u4", encoded.total_values_length // 4
    ).copy()
    separator_indices = np.flatnonzero(ids == separator_id)
    ids[separator_indices] = end_id
    return ids, separator_indices + 1


def _split_at_word_boundaries(text: bytes) -> pa.Array:
    """Split before each space or line feed that follows a visible character.

    No token spans such a boundary. Bytes >= 0xB0, and bytes following the lead byte 0xC3, never
    end a Unicode whitespace character in UTF-8.
    """
    data = np.frombuffer(text, np.uint8)
    whitespace_idx = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    prev = data[whitespace_idx - 1]
    is_boundary = (
        ((prev > 0x20) & (prev < 0x7F))
        | (prev >= 0xB0)
        | (data[whitespace_idx - 2] == 0xC3)
    )
    return _binary_array(
        data, np.concatenate(([0], whitespace_idx[is_boundary], [len(data)]))
    )


def _binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    end_offsets: np.ndarray,
    max_tokens: int,
    with_ids: bool,
) -> pa.RecordBatch:
    doc_lengths = np.diff(end_offsets, prepend=0)
    piece_counts = -(-doc_lengths // max_tokens)
    doc_idx = np.arange(len(doc_lengths)).repeat(piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    piece_offsets = np.append(
        0, end_offsets[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    )
    checksums = [
        zlib.crc32(ids[start:end])
        for start, end in zip(piece_offsets[:-1], piece_offsets[1:])
    ]
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_offsets[:-1] - (end_offsets - doc_lengths)[doc_idx],
        "length": np.diff(piece_offsets),
        "ids_crc32": np.array(checksums, np.int64),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            piece_offsets.astype(np.int32), ids.astype(np.int32)
        )
    return pa.record_batch(columns)
