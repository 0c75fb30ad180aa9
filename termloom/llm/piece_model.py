"""Parse a SentencePiece model file and rebuild it with ``tokenizers`` library components."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARK = "▁"

# Enum values and field numbers of the model's protobuf messages.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, offset + index + 1
    raise ValueError("not a SentencePiece model: a number is cut off")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model: a field is damaged")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


class PieceModel:
    """A unigram or BPE SentencePiece model, parsed from its serialized protobuf."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        fields = defaultdict(list)
        for field_number, value in _fields(serialized):
            fields[field_number].append(value)
        entries = [dict(_fields(entry)) for entry in fields[_PIECES]]
        self.pieces = [entry[_TEXT].decode() for entry in entries]
        self.scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        self.kinds = [entry.get(_KIND, NORMAL) for entry in entries]

        trainer_spec = dict(_fields(b"".join(fields[_TRAINER])))
        self.algorithm = trainer_spec.get(_ALGORITHM, UNIGRAM)
        self.byte_fallback = bool(trainer_spec.get(_BYTE_FALLBACK))
        self.unknown_surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        normalizer_spec = dict(_fields(b"".join(fields[_NORMALIZER])))
        self.character_map = normalizer_spec.get(_CHARACTER_MAP, b"")
        self.dummy_prefix = bool(normalizer_spec.get(_DUMMY_PREFIX, True))
        self.squeeze_spaces = bool(normalizer_spec.get(_SQUEEZE_SPACES, True))

        if UNKNOWN not in self.kinds or self.algorithm not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        self.unknown_id = self.kinds.index(UNKNOWN)

    def _of_kind(self, *kinds: int) -> dict[str, float]:
        entries = zip(self.pieces, self.scores, self.kinds)
        return {piece: score for piece, score, kind in entries if kind in kinds}

    def keeps_words_apart(self) -> bool:
        """Return True if no token can span a word and the whitespace that follows it."""
        pieces = self._of_kind(NORMAL, USER_DEFINED)
        crosses_word_boundary = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        return SPACE_MARK in pieces and not crosses_word_boundary

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the normalizer applied before whitespace escaping, or None if none is needed."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARK}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def _unigram(self) -> models.Model:
        # Prefix special pieces with a space so input never matches them: its spaces are escaped.
        vocab = [
            (f" {piece}" if kind in (UNKNOWN, CONTROL, UNUSED) else piece, score)
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocab, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.Model:
        # SentencePiece stores no merge list; it ranks pairs by the score of the merged piece.
        # It breaks ties by the leftmost pair, which within a run has the longest left part.
        scores = self._of_kind(NORMAL)
        merges = sorted(
            (-score, -split_index, piece[:split_index], piece[split_index:])
            for piece, score in scores.items()
            for split_index in range(1, len(piece))
            if piece[:split_index] in scores and piece[split_index:] in scores
        )
        return models.BPE(
            {piece: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in merges],
            unk_token=self.pieces[self.unknown_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            cache_capacity=0,
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalized and has its leading space."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = [pre_tokenizers.Metaspace(SPACE_MARK, "never", split=False)]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Byte pieces must keep their names, so split literal "<0xNN>" text to prevent a match.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        user_defined_pieces = [
            piece.replace(SPACE_MARK, " ") for piece in self._of_kind(USER_DEFINED)
        ]
        tokenizer.add_tokens(
            [AddedToken(piece, normalized=False) for piece in user_defined_pieces]
        )
        return tokenizer

    def original(self, *, normalizing: bool = True) -> SentencePieceProcessor:
        """Load the model as a native ``SentencePieceProcessor``.

        With ``normalizing=False``, it expects the same pre-normalized input as ``tokenizer``.
        """
        # In a protobuf message, fields that come later override earlier ones.
        identity_spec = bytes(
            [_CHARACTER_MAP * 8 + 2, 0, _DUMMY_PREFIX * 8, 0, _SQUEEZE_SPACES * 8, 0]
        )
        override = (
            b""
            if normalizing
            else bytes([_NORMALIZER * 8 + 2, len(identity_spec)]) + identity_spec
        )
        return SentencePieceProcessor(model_proto=self._serialized + override)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token ID."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece.replace(SPACE_MARK, " ").encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]
