"""Count the tokens of a unigram tokenizer without building the token sequence.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi
recurrence then stores only the best path's score and token count at each position.

The rules match the public unigram tokenizers (Kudo, 2018). Ties between paths are broken by the
longest last piece. An out-of-vocabulary character scores 10 less than the lowest-scoring piece.
With byte fallback it counts as one token per UTF-8 byte; otherwise consecutive unknown characters
count as one token. Scores are summed in double precision and reset for each word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from demandsync.llm.arrays import offsets, slice_by_weight
from demandsync.llm.words import dictionary_encode_words

# The marker that represents a space inside a piece.
WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0
# Word delimiter: a byte that never occurs in valid UTF-8.
_WORD_BREAK = b"\xff"
_CHUNK_BYTES = 4 * 1024 * 1024
_CACHED_WORDS, _LONGEST_CACHED_WORD = 400_000, 64


@dataclass(frozen=True)
class Vocabulary:
    """Piece scores and text normalisation settings for a unigram tokenizer.

    `normalizer` is a serialized SentencePiece model used to normalise the text. Without one, each
    space is replaced with `WORD_START`, and another is prepended to the text.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    def __post_init__(self) -> None:
        if not self.scores or "" in self.scores:
            raise ValueError("a vocabulary needs pieces, and none of them may be empty")

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model file, skipping special pieces, which never match text."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = range(len(processor))
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in checks)
        }
        return cls(scores, any(map(processor.is_byte, piece_ids)), model)


class TokenCounter:
    """Token counter for one vocabulary, with a bounded LRU cache of per-word counts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._normalize = _mark_spaces
        if vocabulary.normalizer:
            self._normalize = SentencePieceProcessor(
                model_proto=vocabulary.normalizer
            ).normalize
        # Words can be counted independently as long as no token can span a word boundary.
        spans_words = re.compile(f"[^{WORD_START}]{WORD_START}").search
        self._by_word = not any(map(spans_words, vocabulary.scores)) and (
            vocabulary.byte_fallback or WORD_START in vocabulary.scores
        )
        self._remembered = lru_cache(_CACHED_WORDS)(self._viterbi)

    def count(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Return the token count of each UTF-8 text, processing each distinct word only once."""
        delimited = pa.array(
            map(self._break_into_words, texts), pa.large_binary(), size=len(texts)
        )
        words = dictionary_encode_words(pc.split_pattern(delimited, _WORD_BREAK))
        counts = [
            (
                self._remembered(word)
                if len(word) <= _LONGEST_CACHED_WORD
                else self._viterbi(word)
            )
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        cumulative_counts = offsets(np.array(counts, np.int64)[words.tokens])
        return np.diff(cumulative_counts[offsets(words.lengths)])

    def _break_into_words(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        normalized = self._normalize(text.decode(errors="replace")).encode()
        if not self._by_word:
            return normalized
        marker = WORD_START.encode()
        return normalized.replace(marker, _WORD_BREAK + marker).replace(
            marker + _WORD_BREAK, marker
        )

    def _viterbi(self, word: bytes) -> int:
        text = word.decode()
        scores, counts, in_unknown_run = [0.0], [0], False
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(text)
        match_end, piece = next(matches, (-1, None))
        for end, character in enumerate(text):
            best_score, count, length = -math.inf, 0, 0
            while match_end == end:
                length, score = piece
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match_end, piece = next(matches, (-1, None))
            is_unknown = length != 1 and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                increment = (
                    len(character.encode())
                    if self._byte_fallback
                    else not in_unknown_run
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + increment
            in_unknown_run = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def _mark_spaces(text: str) -> str:
    return WORD_START + text.replace(" ", WORD_START)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of each full `text`, without a shuffle.

    Null and empty texts count as 0, and BOS and EOS tokens are not counted. All rows and columns
    are preserved, except that an existing `n_tokens` column is replaced.
    """

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            counts = np.zeros(len(texts), np.int64)
            for row_slice in slice_by_weight(sizes, _CHUNK_BYTES):
                counts[row_slice] = counter.count(texts[row_slice].to_pylist())
            yield pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens_udf(F.col("text").cast("binary")))
