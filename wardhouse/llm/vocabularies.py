"""A common interface to pretrained tokenizers for encoding text and mapping token ids to bytes."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

from wardhouse.llm.ragged import lengths_to_offsets

_WORDS_PER_CALL = 32
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Bytes that a byte-level vocabulary maps to their own code points. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary(ABC):
    """A tokenizer stored as raw file content so that it can be serialized and sent to the executors."""

    content: bytes

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, indexed by id."""
        return self._read_token_bytes()

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return np.fromiter(map(len, self.token_bytes), np.int64)

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed words and return the token ids and each word's start offset into them.

        A word that does not round-trip exactly gets no tokens. Words are encoded in chunks, which gives the
        same ids as encoding them individually as long as only the last word of a chunk ends in whitespace.
        """
        split_points = {idx + 1 for idx, word in enumerate(words) if word[-1].isspace()}
        bounds = sorted(
            {*range(0, len(words), _WORDS_PER_CALL), *split_points, len(words)}
        )
        chunks = list(zip(bounds, bounds[1:]))
        encoded = self._spelling(["".join(words[start:stop]) for start, stop in chunks])
        word_sizes = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
        for idx, (start, stop) in enumerate(chunks):
            if not encoded[idx]:
                ids_per_word = self._spelling(words[start:stop])
                word_sizes[start:stop] *= [bool(ids) for ids in ids_per_word]
                encoded[idx] = list(chain.from_iterable(ids_per_word))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(
            lengths_to_offsets(self.token_sizes[ids]), lengths_to_offsets(word_sizes)
        )

    def _spelling(self, texts: Sequence[str]) -> list[list[int]]:
        id_to_bytes = self.token_bytes.__getitem__
        encoded = zip(self._encode(texts), texts)
        return [
            ids if b"".join(map(id_to_bytes, ids)) == text.encode() else []
            for ids, text in encoded
        ]

    @abstractmethod
    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode space-prefixed texts as token ids, without special tokens."""

    @abstractmethod
    def _read_token_bytes(self) -> list[bytes]:
        """Convert each token from the tokenizer's internal representation to bytes, in id order."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE in the JSON format of the `tokenizers` library."""

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _read_token_bytes(self) -> list[bytes]:
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        to_latin = dict(enumerate(non_printable, start=256))
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        return [
            token.translate(to_latin).encode("latin-1", "replace") for token in tokens
        ]


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model, which automatically prepends a space to every non-empty text."""

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        encoded = (
            self._processor.encode([text[1:] for text in texts], num_threads=1)
            if texts
            else []
        )
        return [ids or [self._processor.piece_to_id(_PIECE_SPACE)] for ids in encoded]

    def _read_token_bytes(self) -> list[bytes]:
        model = self._processor
        pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for token_id, piece in pieces
        ]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer from a `.json` or `.model` file. Raises ValueError if any token spans a word boundary."""
    vocabulary_cls = (
        ByteLevelVocabulary if path.endswith(".json") else SentencePieceVocabulary
    )
    content = Path(path).read_bytes()
    if any(
        re.search(rb"[!-~] ", token) for token in vocabulary_cls(content).token_bytes
    ):
        raise ValueError(f"{path} has tokens that span words")
    return vocabulary_cls(content)
