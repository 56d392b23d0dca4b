"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import chunks

SPACE = "▁"
#: How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
#: Segments whose counts a worker remembers.
REMEMBERED = 400_000


class Vocabulary:
    """Pieces and scores of a SentencePiece model file, read as a unigram vocabulary."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        ids = range(size)
        self.pieces = self.processor.id_to_piece(list(ids))
        special = [self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i)
                   or self.processor.is_byte(i) for i in ids]
        self.scores = np.array([self.processor.get_score(i) for i in ids])
        self.lengths = np.array([len(p) for p in self.pieces])
        self.score_of, self.length_of = self.scores.tolist(), self.lengths.tolist()
        self.normal = ~np.array(special)
        self.byte_ids = {int(self.pieces[i][1:-1], 16): i for i in ids if self.processor.is_byte(i)}
        self.unknown_score = self.scores[self.normal].min() - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in np.flatnonzero(self.normal).tolist():
            self.matches.add_word(self.pieces[i], i)
        self.matches.make_automaton()
        self.segments = self._segments()

    def _segments(self) -> re.Pattern:
        """Splits normalised text where no piece can reach across, so that each part stands for itself."""
        known = [self.pieces[i] for i in np.flatnonzero(self.normal)]
        if any(SPACE in p.lstrip(SPACE) for p in known):
            return re.compile(r".+", re.S)
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in known))
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))

    def best(self, segment: str) -> tuple[float, int]:
        """Score and number of pieces of the best segmentation.

        Of equally good ones the tokenizer takes, at each place, the last piece that begins first. A
        character that no piece covers counts as one token for each byte if the vocabulary has
        bytes, else a run of them as one.
        """
        n = len(segment)
        score, pieces, unknown = [0.0] + [-np.inf] * n, [0] * (n + 1), [False] * (n + 1)
        found: list[list[int]] = [[] for _ in range(n)]
        for end, piece in self.matches.iter(segment):
            found[end].append(piece)  # longest first
        for end in range(1, n + 1):
            best, at, single = -np.inf, 0, False
            for piece in found[end - 1]:
                start = end - self.length_of[piece]
                single |= start == end - 1
                if (value := score[start] + self.score_of[piece]) > best:
                    best, at = value, start
            pieces[end] = pieces[at] + 1
            if not single and (value := score[end - 1] + self.unknown_score) > best:
                best, unknown[end] = value, True
                more = len(segment[end - 1].encode("utf-8", "replace")) if self.byte_ids else not unknown[end - 1]
                pieces[end] = pieces[end - 1] + more
            score[end] = best
        return score[n], pieces[n]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary, read once in each worker."""
    return Vocabulary(model)


class Counts(dict):
    """Score and token count of each segment seen, worked out once."""

    def __init__(self, words: Vocabulary):
        super().__init__()
        self.words = words

    def __missing__(self, segment):
        self[segment] = found = self.words.best(segment)
        return found


@lru_cache(maxsize=1)
def counts_of(model: bytes) -> Counts:
    return Counts(vocabulary(model))


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """Number of tokens and score of each whole text's best segmentation.

    ``model`` is the content of a SentencePiece model file; a file made for another method is read as
    a unigram vocabulary with its scores. Takes ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_tokens`` and ``score``. A null or empty text has no tokens. Repeated rows
    come back as often as they came; no rows give none.

    Scores are summed in double precision and part by part, so on long texts sums differ from the
    tokenizer's single precision, and so may choices that hang on its rounding.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        words, known = vocabulary(sent.value), counts_of(sent.value)
        split, normalise = words.segments.findall, words.processor.normalize
        for batch in chunks(batches, "text"):
            scores, sizes = [], []
            for text in batch["text"].to_pylist():
                found = [known[x] for x in split(normalise(text))] if text else []
                scores.append(sum(x[0] for x in found))
                sizes.append(sum(x[1] for x in found))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(scores, pa.float64())],
                ["doc_id", "n_tokens", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_tokens long, score double")
