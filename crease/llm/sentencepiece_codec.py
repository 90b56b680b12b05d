"""SentencePiece encoding and decoding of whole documents with an existing model.

White space is marked as SentencePiece marks it and the text is cut into marked words, which no
piece crosses. The distinct words of a batch are sorted, which lines them up as a depth-first walk
of their trie: neighbours share prefixes, and the forward table of a Viterbi search over pieces is
kept for the shared part and computed for the rest only.

Unigram models take the path with the largest sum of piece scores. In BPE models a path may only
put two pieces side by side that merging would keep apart; one path is left for every prefix, the
one that BPE builds. The ids are those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from crease.llm.corpus import read_table, text_blocks

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
LATIN = "A-Za-zÀ-ɏ"
WORDS_KEPT = 300_000
PAIRS_KEPT = 300_000
UNKNOWN_PENALTY = 10.0
IMPOSSIBLE = float("-inf")
# Characters from which on merging keeps its pairs in a heap.
LONG = 64
NORMAL, BYTE = 1, 6
UNIGRAM, BPE = 1, 2


class PieceCodec:
    """Encoder and decoder for one model, with the ids of recent words kept in a bounded table."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind, rules = proto.trainer_spec.model_type, proto.normalizer_spec
        if kind not in (UNIGRAM, BPE) or not proto.trainer_spec.byte_fallback:
            raise ValueError("only unigram and BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep the text as it is, behind one space, are supported")
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        self.ids = {p.piece: i for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.output = [p.piece.replace(MARK, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        # Every end of a piece, with the score where it is itself a piece: tells when to stop looking for longer ones.
        self.tails = {p[i:]: None for p in self.scores for i in range(len(p))} | self.scores
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.bpe = kind == BPE
        self.pairs = 0
        self.apart: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.words: dict[str, bytes] = {}  # ids as 32-bit integers: they join fast and take little room
        self.word = self.word_pattern()

    def word_pattern(self) -> re.Pattern:
        """Cuts a marked text into stretches that no piece reaches across.

        Besides the marks, that is at line ends and between a Latin letter and a punctuation mark,
        where no piece of the model has the two side by side. The fewer stretches carry their
        punctuation, the fewer distinct ones there are to encode.
        """
        line_end = "" if any("\n" in p for p in self.ids) else "\n"
        inside = set(re.findall(f"(?<=[{LATIN}])[^{LATIN}]", "\0".join(self.ids)))
        apart = re.escape("".join(c for c in string.punctuation if c not in inside))
        other, letters = f"[^{LATIN}{MARK}{line_end}]*", f"[{LATIN}]*"
        return re.compile(f"\n|{MARK}*{other}{letters}(?:[^{LATIN}{MARK}{line_end}{apart}]{other}{letters})*")

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are merged until none can be."""
        if len(text) > LONG:
            return self.merged_long(text)
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, IMPOSSIBLE) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > IMPOSSIBLE:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], IMPOSSIBLE)
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], IMPOSSIBLE)
        return parts

    def merged_long(self, text: str) -> list[str]:
        """As :meth:`merged`, with the pairs in a heap: the time hardly grows faster than the text."""
        parts, count, score = list(text), len(text), self.scores.get
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        pairs: list[tuple[float, int, str, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < count and (found := score(parts[i] + parts[j])) is not None:
                heappush(pairs, (-found, i, parts[i], parts[j]))

        for i in range(count - 1):
            offer(i, i + 1)
        while pairs:
            _, i, left, right = heappop(pairs)
            j = after[i]
            if parts[i] != left or j >= count or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = left + right, ""
            after[i] = after[j]
            if after[i] < count:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [part for part in parts if part]

    def keeps_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side; with an empty ``left``, whether it makes ``right``."""
        result = self.apart[left][right] = self.merged(left + right) == [p for p in (left, right) if p]
        self.pairs += 1
        return result

    def learn(self, words: list[str]) -> None:
        """Encode distinct words in sorted order, keeping the forward table of shared prefixes.

        The table has, for every prefix of the current word, the sum of the best path's scores, its
        last piece, and what is known of the pieces that may follow that one.
        """
        tails, bpe = self.tails, self.bpe
        sums, lasts, follows = [0.0], [""], [self.apart[""]]
        previous = ""
        for word in sorted(words):
            if bpe and MARK * 2 in word:
                # Runs of spaces merge by their place in the run, which neighbours alone don't tell.
                self.words[word] = self.to_ids(self.merged(word))
                continue
            shared = next((i for i, (a, b) in enumerate(zip(previous, word, strict=False)) if a != b), min(len(previous), len(word)))
            del sums[shared + 1 :], lasts[shared + 1 :], follows[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                total, last = IMPOSSIBLE, ""
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    score = tails.get(piece, IMPOSSIBLE)
                    if score is None:
                        continue
                    if score == IMPOSSIBLE:
                        if start < end - 1:
                            break
                        score = self.unknown
                    if bpe:
                        kept = follows[start].get(piece)
                        if kept or kept is None and self.keeps_apart(lasts[start], piece):
                            total, last = sums[start] + score, piece
                            break
                    elif sums[start] + score >= total:
                        total, last = sums[start] + score, piece
                sums.append(total)
                lasts.append(last)
                follows.append(self.apart[last])
            pieces, end = [], len(word)
            while end:
                pieces.append(lasts[end])
                end -= len(lasts[end])
            self.words[word] = self.to_ids(pieces[::-1])
            previous = word

    def to_ids(self, pieces: list[str]) -> bytes:
        """Packed piece ids; a character without a piece becomes its UTF-8 bytes."""
        ids: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        if self.pairs > PAIRS_KEPT:
            self.apart.clear()
            self.pairs = 0
        cut = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn(list(set(chain.from_iterable(cut)).difference(self.words)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space that encoding puts in front."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per model and Python worker, so that its word table outlives a batch."""
    return PieceCodec(model)


def encoded(text: str, model: bytes) -> Column:
    """Struct of ``piece_ids`` for ``text`` and the text ``decoded`` from them; nulls for a null text."""

    @F.pandas_udf("piece_ids array<int>, decoded string")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for texts in chain.from_iterable(map(text_blocks, batches)):  # small results keep the worker's memory low
            ids = codec.encode([t or "" for t in texts])
            rows = [(None, None) if t is None else (i, codec.decode(i)) for t, i in zip(texts, ids, strict=True)]
            yield pd.DataFrame(rows, columns=["piece_ids", "decoded"])

    return of_batches(F.col(text))


def decoded(ids: str, model: bytes) -> Column:
    """Column of the text for piece ids; the inverse of encoding (a literal U+2581 becomes a space)."""

    @F.pandas_udf("string")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model)
        for lists in batches:
            yield pd.Series([None if i is None else codec.decode(i) for i in lists], dtype=object)

    return of_batches(F.col(ids))


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names; executors get its content."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, ``piece_ids``, their number ``n_pieces`` and the text ``decoded`` from them.

    Null texts have null ids and count 0; empty tables give empty results; repeated rows stay.
    """
    both = documents.select(F.col(id_column), encoded(text, model).alias("e"))
    count = F.coalesce(F.greatest(F.size("e.piece_ids"), F.lit(0)), F.lit(0))
    return both.select(id_column, "e.piece_ids", count.alias("n_pieces"), "e.decoded")


def piece_ids(spark: SparkSession, location: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    return encode_documents(read_table(spark, location, "documents"), read_model())
