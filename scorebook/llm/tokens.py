"""Tokenize documents into pieces of token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scorebook.llm.arrays import chunk_texts
from scorebook.llm.columns import utf8

ID_BYTES = 4

_PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_CHUNK_BYTES = 4 << 20
_PART_CACHE_SIZE = 1 << 19
_WORD_END = 2**32 - 1

# Printable Latin characters, excluding "<" because added tokens start with it.
_LATIN = [
    chr(codepoint)
    for codepoint in (*range(0x21, 0x7F), *range(0xA1, 0x180))
    if codepoint != ord("<")
]

# Serialised preprocessing config of a tokenizer that lowercases text and discards whitespace.
_PART_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PART_PATTERN},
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


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split into pieces of ``max_tokens``.

    Returns the id, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's last piece can be shorter.
    The tokenizer file is read on the driver and shipped to executors in the task closure.

    A null or empty text produces one piece containing only ``eos_token_id``. Duplicate rows produce
    duplicate pieces, and null ids are passed through. Other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    texts = documents.select(id_column, utf8(text_column)).toDF("id", "text")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        eos_bytes = _pack_ids([eos_token_id])
        for batch in batches:
            row_offset = 0
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES, batch.num_rows):
                row_indices, *columns = zip(
                    *_split_into_pieces(encoder.encode(chunk), eos_bytes, max_tokens)
                )
                pieces = pa.record_batch(columns, schema=_PIECE_SCHEMA)
                yield pieces.add_column(
                    0, "id", batch["id"][row_offset:].take(list(row_indices))
                )
                row_offset += len(chunk)

    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_column)


def _split_into_pieces(
    encoded: pa.Array, eos_bytes: bytes, max_tokens: int
) -> Iterator[tuple]:
    for row_index, text_ids in enumerate(encoded):
        ids = text_ids.as_py() + eos_bytes
        for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            piece_ids = ids[ID_BYTES * start : ID_BYTES * (start + max_tokens)]
            yield row_index, piece_index, start, len(piece_ids) // ID_BYTES, piece_ids


class Encoder:
    """Encodes text to the same ids as the tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, so
    only distinct words are encoded. Normalisation only lowercases Latin-script words, so their
    pre-tokens are passed directly to the tokenizer's model. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(self._tokenizer)
        if self._wordwise:
            letters = "".join(filter(str.isalpha, _LATIN))
            digits = "".join(filter(str.isnumeric, _LATIN))
            latin_pattern = _PART_PATTERN.replace(r"\p{L}", letters).replace(
                r"\p{N}", digits
            )
            self._parts_and_spaces = re.compile(f" |{latin_pattern}").findall
            self._latin_and_other = re.compile(
                f"(?<![^ ])([{re.escape(''.join(_LATIN))}]*+[^ ]++)"
            ).split
            self._part_ids = _build_part_encoder(self._tokenizer)

    def encode(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the packed token ids of each UTF-8 text. Invalid bytes are decoded as U+FFFD."""
        if not self._wordwise:
            return pa.array(
                [self._whole(text.decode(errors="replace")) for text in texts]
            )
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._each_word(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _each_word(self, words: pa.Array) -> pa.Array:
        """Encode the words as one space-delimited string, then split the ids at word boundaries."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[
            0
        ].as_py()
        segments = self._latin_and_other(joined.decode(errors="replace") + " ")
        segments[1::2] = map(self._whole, segments[1::2])
        segments[::2] = [
            b"".join(map(self._part_ids, self._parts_and_spaces(segment.lower())))
            for segment in segments[::2]
        ]
        delimited_ids = np.frombuffer(b"".join(segments), "<u4")
        word_ends = np.flatnonzero(delimited_ids == _WORD_END)
        offsets = ID_BYTES * np.append(0, word_ends - np.arange(len(word_ends))).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(delimited_ids[delimited_ids != _WORD_END]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _is_wordwise(tokenizer: Tokenizer) -> bool:
    def get_steps(component: object, key: str) -> list[dict] | None:
        return (
            None if component is None else json.loads(component.__getstate__()).get(key)
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        get_steps(tokenizer.normalizer, "normalizers") == _WORDWISE_NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(re.fullmatch(r"<\S+", token.content) for token in added_tokens)
    )


def _build_part_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Build a cached function that maps a lowercase Latin pre-token, or a space, to packed ids."""
    to_byte_level = tokenizer.pre_tokenizer[1].pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    byte_level_table = {
        ord(char): to_byte_level(char)[0][0] for char in "".join(_LATIN).lower()
    }

    @functools.lru_cache(_PART_CACHE_SIZE)
    def encode_part(part: str) -> bytes:
        if part == " ":
            return _pack_ids([_WORD_END])
        byte_level_part = part if part.isascii() else part.translate(byte_level_table)
        return _pack_ids([token.id for token in tokenize(byte_level_part)])

    return encode_part


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
