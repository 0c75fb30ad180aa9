"""Encode texts to SentencePiece ids and decode them, using the ``tokenizers`` library.

Most models have no tokens that span words. For these, a task encodes each distinct word once, in
multithreaded batches, and assembles the documents from the per-word ids. This makes it cheap enough
to verify every word against the reference SentencePiece encoder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from termloom.llm.arrays import (
    bounded_slices,
    distinct,
    to_list_array,
    lengths_to_offsets,
    pack_strings,
    unpack_strings,
)
from termloom.llm.piece_model import SPACE_MARK, PieceModel
from termloom.llm.texts import text_or_empty, with_computed_columns
from termloom.sources import filesystem

_BATCH_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 1 << 16
_DECODED_IDS = 1 << 20
_MAX_CACHE_BYTES = 64 << 20
_END_OF_WORD = re.compile(rb"[^ ](?= )")


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """Parse a ``.model`` file from any file system that Spark can read."""
    return PieceModel(filesystem.read_bytes(spark, path))


def _prefix_sums_at(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of ``values`` at each index in ``bounds``."""
    return lengths_to_offsets(values)[bounds]


class Encoder:
    """Encodes batches of texts, using a size-limited cache of encoded words."""

    def __init__(self, model: PieceModel, verify: bool):
        self._prefix = " " * model.dummy_prefix
        self._by_word = model.keeps_words_apart()
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._original = model.original() if verify else None
        self._original_on_words = model.original(normalizing=False) if verify else None
        self._forget()

    def _forget(self) -> None:
        self._known = self._encode_words(pa.array([], pa.large_binary()))

    def _encode_words(self, words: pa.Array) -> pa.Table:
        word_list = words.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            word_list, add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        expected = (
            self._original_on_words.encode(word_list, num_threads=1)
            if self._original
            else ids
        )
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.table(
            {
                "word": words,
                "ids": to_list_array(
                    flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                ),
                "differs": np.fromiter(map(list.__ne__, ids, expected), bool),
            }
        )

    def _look_up(self, words: pa.Array) -> pa.Table:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._known)
        words, indices = distinct(
            pa.concat_arrays([*self._known["word"].chunks, words])
        )
        new_words = words[n_cached:]
        batches = bounded_slices(
            np.diff(unpack_strings(new_words)[1]), _ENCODE_BATCH_BYTES
        )
        encoded = [self._encode_words(new_words[batch]) for batch in batches]
        self._known = pa.concat_tables([self._known, *encoded]).combine_chunks()
        return self._known.select(["ids", "differs"]).take(indices[n_cached:])

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        spaced = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        return pc.binary_join_element_wise(prefixes, spaced, "")

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, including leading spaces, and the index of each text's first word."""
        data, offsets = unpack_strings(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_space = data == ord(" ")
            boundaries[1:-1] = is_space[1:] > is_space[:-1]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return pack_strings(data, boundaries), np.searchsorted(boundaries, offsets)

    def _stretches(self, normalized: pa.Array) -> Iterator[pa.Array]:
        """Yield the batch as is, or split a single long text into chunks at token boundaries."""
        data = unpack_strings(normalized)[0]
        can_split = self._by_word and len(normalized) == 1
        while can_split and (match := _END_OF_WORD.search(data, _BATCH_BYTES)):
            chunks = pack_strings(data, np.array([0, match.end(), len(data)]))
            data = data[match.end() :]
            yield chunks[:1]
            normalized = chunks[1:]
        yield normalized

    def _encode_stretch(
        self, normalized: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return flat ids, and cumulative id and mismatched-word counts at each text boundary."""
        words, bounds = self._split(normalized)
        encoded = self._look_up(words)
        ids = encoded["ids"].combine_chunks()
        n_ids = ids.value_lengths().to_numpy()
        is_mismatch = encoded["differs"].to_numpy()
        return (
            ids.flatten(),
            _prefix_sums_at(n_ids, bounds),
            _prefix_sums_at(is_mismatch, bounds),
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's ids and whether the two libraries agreed on it during verification."""
        normalized = self._normalize(texts)
        flat_ids, n_ids, n_mismatches = zip(
            *map(self._encode_stretch, self._stretches(normalized))
        )
        ids = to_list_array(pa.concat_arrays(flat_ids), sum(n_ids))
        parity = np.diff(sum(n_mismatches)) == 0
        if self._original and self._normalizer:
            expected = self._original.normalize(texts.to_pylist())
            parity &= np.asarray(
                pc.equal(normalized, pc.replace_substring(expected, SPACE_MARK, " "))
            )
        if not parity.all():
            fallback_ids = self._original.encode(
                texts.filter(~parity).to_pylist(), num_threads=1
            )
            indices = np.where(
                parity, np.arange(len(ids)), len(ids) + np.cumsum(~parity) - 1
            )
            ids = pa.concat_arrays([ids, pa.array(fallback_ids, ids.type)]).take(
                indices
            )
        return ids, parity


class Decoder:
    """Decodes batches of id lists to bytes by looking up each piece's surface form."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._unknown_id = model.unknown_id
        self._drops_prefix = model.dummy_prefix or model.squeeze_spaces

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        bounds = lengths_to_offsets(ids.value_lengths().to_numpy())
        chunks = [np.zeros(0, np.uint8)]
        byte_offsets = np.zeros_like(bounds)
        for start in range(0, len(flat_ids), _DECODED_IDS):
            batch = flat_ids[start : start + _DECODED_IDS].fill_null(-1).to_numpy()
            batch = np.where(
                (batch >= 0) & (batch < len(self._surfaces)), batch, self._unknown_id
            )
            data, offsets = unpack_strings(self._surfaces.take(batch))
            chunks.append(data)
            byte_offsets += offsets[(bounds - start).clip(0, len(batch))]
        texts = pack_strings(np.concatenate(chunks), byte_offsets).cast(pa.binary())
        if not self._drops_prefix:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


def encode_texts(
    docs: DataFrame, model: PieceModel, *, verify: bool = True, threads: int = 2
) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (without BOS and EOS tokens) and their count ``n_tokens``.

    ``verify`` adds two more columns. ``parity`` is true if the reference SentencePiece encoder
    agrees on every word; otherwise the reference ids are returned. ``round_trip`` is true if the
    ids decode to exactly the input text, which fails if normalization changes the text or if it
    contains the space marker U+2581.
    Each worker process keeps the ``threads`` setting of its first encoding job.

    Null and empty texts have no ids. Very long texts are encoded in full, in chunks of bounded
    size unless the model has tokens that span words. Rows are processed independently. Other
    columns are preserved unless they share a name with an output column. Empty input returns an
    empty DataFrame.
    """

    def encode_batches(batches):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        encoder = Encoder(model, verify)
        decoder = Decoder(model)
        for texts in batches:
            ids, parity = encoder.encode(texts)
            columns = {"ids": ids, "n_tokens": ids.value_lengths(), "parity": parity}
            if verify:
                columns["round_trip"] = pc.equal(
                    decoder.decode(ids), texts.cast(pa.binary())
                )
            yield columns

    schema = (
        "ids array<int>, n_tokens long"
        + ", parity boolean, round_trip boolean" * verify
    )
    return with_computed_columns(
        docs, text_or_empty("text"), schema, encode_batches, batch_size=_BATCH_BYTES
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into ``text``.

    Null lists and control tokens decode to an empty string. Null and out-of-vocabulary ids are
    treated as the unknown token, and invalid UTF-8 bytes become U+FFFD. Lists of any length are
    decoded in full. Empty input returns an empty DataFrame.
    """

    def decode_batches(batches):
        decoder = Decoder(model)
        return ({"text": decoder.decode(ids)} for ids in batches)

    ids = coalesce(col("ids"), array())
    decoded = with_computed_columns(df, ids, "text binary", decode_batches)
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
