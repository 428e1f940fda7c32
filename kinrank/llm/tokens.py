"""Batch tokenization of full texts, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kinrank.llm.batches import lengths_to_offsets, pack, unpack

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Maximum number of short text pieces whose token ids are cached per worker, at about 40 bytes per entry.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_BYTES = 32
CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})

# Segments are appended to the cache without copying, and compacted once there are more than this many.
MAX_CACHE_SEGMENTS = 256

# The overhead of a tokenizer call is about the cost of encoding one word, so batch up to this many pieces per call.
PIECES_PER_CALL = 128


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer for use inside Spark tasks. Its file is broadcast, so it only needs to exist on the driver.

    Byte-level BPE never merges across word boundaries, so each distinct word is encoded once and cached per worker.
    This gives the same token ids as encoding full texts at a fraction of the cost. Other tokenizers fall back to
    encoding full texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self._by_words = _respects_word_boundaries(json.loads(definition))
        # Workers reuse broadcast values across tasks, so the loaded tokenizer and the cache stored here persist too.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def __enter__(self) -> SharedTokenizer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        """Release the tokenizer and caches on the workers. Any DataFrame that uses it must already be materialised."""
        self._state.destroy()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting the texts."""
        if self._by_words:
            ids, offsets = self._encode_by_words(texts)
        else:
            encoded = [
                self._ids_of(text)
                for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            ]
            ids, offsets = unpack(pa.array(encoded, pa.large_binary()), ID_TYPE)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts, np.uint8)
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pack(data, piece_offsets).dictionary_encode()
        encoded, positions = self._look_up(pieces.dictionary)
        ids, id_offsets = unpack(encoded.take(positions).take(pieces.indices), ID_TYPE)
        return ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _look_up(self, distinct_pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token ids of cache hits followed by cache misses, and each piece's index in that array."""
        state = self._loaded()
        match_indices = pc.index_in(state["memo"]["piece"], distinct_pieces)
        cached_ids = state["memo"]["ids"].filter(match_indices.is_valid())
        positions = np.full(len(distinct_pieces), -1)
        positions[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))

        new_pieces = distinct_pieces.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(new_pieces))
        new_ids = self._encode_pieces(new_pieces)
        state["memo"] = _extend_cache(
            state["memo"], pa.table([new_pieces, new_ids], CACHE_SCHEMA)
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]), positions

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed token ids. Pieces are concatenated where safe, then split again by byte offset."""
        data, offsets = unpack(pieces, np.uint8)
        is_break = ~_word_boundary_mask(data)[offsets] | (
            np.arange(len(offsets)) % PIECES_PER_CALL == 0
        )
        strings = pack(data, offsets[is_break]).to_pylist()
        ids = np.frombuffer(b"".join(map(self._ids_of, strings)), ID_TYPE)
        return pack(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._loaded()["token_bytes"][ids]), offsets
            ),
        )

    def _ids_of(self, text: bytes) -> bytes:
        (encoding,) = self._loaded()["tokenizer"].encode_batch_fast(
            [_decode_utf8(text)], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _loaded(self) -> dict:
        state = self._state.value
        if "tokenizer" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            # Byte-level tokens use one character per byte, so string length equals byte length.
            vocabulary = tokenizer.get_vocab()
            token_bytes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int64)
            state.update(
                tokenizer=tokenizer,
                token_bytes=token_bytes,
                memo=CACHE_SCHEMA.empty_table(),
            )
        return state


def _extend_cache(cache: pa.Table, new_entries: pa.Table) -> pa.Table:
    """Return the cache with the new entries for short pieces appended, up to its size limit."""
    indices = np.flatnonzero(
        pc.binary_length(new_entries["piece"]).to_numpy() <= MAX_CACHED_PIECE_BYTES
    )[: MAX_CACHED_PIECES - len(cache)]
    if len(indices):
        cache = pa.concat_tables([cache, new_entries.take(indices)])
    return (
        cache.combine_chunks()
        if cache["piece"].num_chunks > MAX_CACHE_SEGMENTS
        else cache
    )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with a question mark to preserve the byte length."""
    return data.decode(errors="surrogateescape").encode(errors="replace").decode()


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark byte offsets that no token spans: whitespace after a visible character, or punctuation after a letter."""
    is_visible = (data >= 0x21) & (data <= 0x7E)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether splitting a text at ``_word_boundary_mask`` is guaranteed to preserve its token ids."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    model = definition["model"]
    if not is_byte_level or definition.get("normalizer") or model.get("type") != "BPE":
        return False
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    has_every_byte = all(
        character in model["vocab"] for character in ByteLevel.alphabet()
    )
    return (
        has_every_byte
        and not has_unsupported_options
        and all(map(_is_literal_token, definition["added_tokens"]))
    )


def _is_literal_token(token: dict) -> bool:
    """Return whether a special token matches exactly its own ASCII content and contains no word boundary."""
    has_boundary = _word_boundary_mask(
        np.frombuffer(token["content"].encode(), np.uint8)
    ).any()
    return token["content"].isascii() and not (
        has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
    )
