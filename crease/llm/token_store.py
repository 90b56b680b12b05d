"""Token ids of a corpus in compact files with access to single documents.

A store is a folder of three Parquet tables that Spark writes, so that lost tasks are simply run
again and any shared file system will do:

``header``    one row: the shared zstandard dictionary and its SHA-256, which every segment repeats
``segments``  a few megabytes of documents each, in ascending id order. ``frames`` holds their ids as
              little-endian 32-bit integers, each document compressed for itself with the shared
              dictionary, end to end; ``doc_ids``, ``offsets`` and ``counts`` are the index into it
``parts``     for each range of ids that one task wrote, the number of tokens before it

A document is read by filtering segments on ``first_id`` and ``last_id`` and decompressing one
frame. The dictionary is what makes frames of a few dozen tokens small.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, islice, pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.corpus import bounded_sample, read_table, stored, text_blocks
from crease.workspace import work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WORDS_KEPT = 800_000
WORDS_A_TEXT = 200
MARKS_KEPT = 10_000
# The rules that encoding word by word relies on: how the tokenizer normalizes a text, and where it cuts.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = re.compile("[a-zß-öø-ɏ]+")
MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"  # not those that contractions and special tokens are made of
DICTIONARY_BYTES = 64 << 10
DICTIONARY_TEXTS = 2_000
SEGMENT_BYTES = 4 << 20
SEGMENT_SCHEMA = (
    "part int, start_in_part long, first_id long, last_id long, dictionary string, "
    "doc_ids array<long>, offsets array<long>, counts array<long>, frames binary"
)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer drops white space and no token reaches across it, so the ids of a text are those
    of its words in a row. They are kept as packed 32-bit integers.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        rules = json.loads(tokenizer)
        steps = [step["type"] for step in (rules["normalizer"] or {}).get("normalizers", [])]
        cuts = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern")
        if steps != NORMALIZERS or cuts != {"Regex": WORD_CUTS} or rules["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError("only tokenizers that lower letters and cut at words, digits and marks are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words: dict[bytes, bytes] = {}
        self.marks = {b"": b""}
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encodings]

    def packed_letters(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The same for words of Latin letters only, a few hundred to a text, cut where a word ends."""
        for batch in batched(batched(words, WORDS_A_TEXT), 50):
            for line, ids in zip(batch, self.packed([" ".join(line) for line in batch]), strict=True):
                ends = (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1) * 4
                cuts = [0, *ends.tolist()]
                yield from zip(line, (ids[a:b] for a, b in pairwise(cuts)), strict=True)

    def learn(self, words: list[bytes]) -> None:
        """Encode words that are not in the table.

        Marks behind a letter or digit are tokens of their own, so a word without them is encoded once
        for all the marks that may follow it.
        """
        stems = [w.rstrip(MARKS) for w in words]
        letters, others = [], []
        for stem in set(stems).difference(self.words, [b""]):
            text = stem.decode()
            (letters if stem.isalpha() or LETTERS.fullmatch(text.lower()) else others).append(text)
        self.words.update((s.encode(), ids) for s, ids in chain(self.packed_letters(letters), zip(others, self.packed(others), strict=True)))
        whole = []
        for word, stem in zip(words, stems, strict=True):
            if len(word) == len(stem):
                continue
            if stem[-1:].isalnum() or LETTERS.fullmatch(stem.decode().lower()):
                self.words[word] = self.words[stem] + self.ids_of_marks(word[len(stem) :])
            else:
                whole.append(word)
        self.words.update(zip(whole, self.packed([w.decode() for w in whole]), strict=True))

    def ids_of_marks(self, marks: bytes) -> bytes:
        """Packed ids of a run of marks."""
        if marks not in self.marks:
            if len(self.marks) > MARKS_KEPT:
                self.marks = {b"": b""}
            self.marks[marks] = self.packed([marks.decode()])[0]
        return self.marks[marks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, with the end id; a null text is an empty one."""
        if len(self.words) > WORDS_KEPT:
            # The words learned first are the most common ones.
            self.words = dict(islice(self.words.items(), WORDS_KEPT // 4))
        # bytes.split cuts at ASCII white space only; the tokenizer deals with any other kind. It lowers
        # letters itself, except in the names of special tokens, which start with "<|".
        raw = [(t or "").encode("utf-8", "replace") for t in texts]
        cut = [(r if b"<|" in r else r.lower()).split() for r in raw]
        self.learn(list(set(chain.from_iterable(cut)).difference(self.words)))
        end = np.array([END_ID], "<u4").tobytes()
        return [b"".join(map(self.words.__getitem__, words)) + end for words in cut]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, so that its word table outlives a batch."""
    return WordEncoder(tokenizer)


def token_frames(text: str, tokenizer: str, dictionary: bytes | None = None) -> Column:
    """The packed ids of ``text``, compressed with ``dictionary`` where one is given."""

    @F.pandas_udf("binary")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokenizer)
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, **shared)
        for texts in chain.from_iterable(map(text_blocks, batches)):  # small results keep the worker's memory low
            packed = encoder.encode(texts)
            yield pd.Series(packed if dictionary is None else [compressor.compress(p) for p in packed], dtype=object)

    return of_batches(F.col(text))


def train_dictionary(documents: DataFrame, tokenizer: str, id_column: str, text: str, texts: int = DICTIONARY_TEXTS) -> bytes:
    """A zstandard dictionary from the ids of at most ``texts`` documents; empty if they are too few to learn from."""
    chosen = bounded_sample(documents.select(F.col(id_column).alias("key")), "key", texts).distinct()
    sample = documents.join(F.broadcast(chosen), documents[id_column] == chosen["key"])
    # The first thousands of tokens of a text show its patterns; this keeps the sample itself bounded.
    packed = [bytes(r[0]) for r in sample.select(F.substring(token_frames(text, tokenizer), 1, 1 << 14)).limit(texts).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, packed).as_bytes()
    except zstandard.ZstdError:
        return b""


def _segments(dictionary: str):
    """Packs documents that arrive in order into segments."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def segment() -> pd.DataFrame:
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames])[:-1])).astype(np.int64)
            known = [i for i in ids if i is not None]
            row = (part, start, min(known, default=None), max(known, default=None), dictionary, ids, offsets, counts, b"".join(frames))
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENT_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, count, frame in zip(batch["doc_id"], batch["n_tokens"], batch["frame"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                counts.append(count)
                frames.append(frame)
                size += len(frame)
                if size >= SEGMENT_BYTES:
                    yield segment()
                    start += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if frames:
            yield segment()

    return pack


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id", text: str = "text") -> None:
    """Write the token store of ``documents`` to ``folder``, which must not exist yet.

    Every row becomes a document, in ascending id order: rows without an id come first, rows that
    repeat an id follow each other. A null text is stored like an empty one, as the end id alone.
    """
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer, id_column, text)
    name = hashlib.sha256(dictionary).hexdigest()
    frames = documents.select(F.col(id_column).cast("long").alias("doc_id"), token_frames(text, tokenizer, dictionary).alias("frame"))
    # Stored before it is sorted: the range partitioner reads its input twice.
    frames = stored(frames)
    ordered = frames.withColumn("n_tokens", _frame_tokens("frame", dictionary)).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
    ordered.mapInPandas(_segments(name), SEGMENT_SCHEMA).write.parquet(f"{folder}/segments")
    totals = spark.read.parquet(f"{folder}/segments").groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"))
    parts.coalesce(1).write.parquet(f"{folder}/parts")
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(f"{folder}/header")


def _frame_tokens(frame: str, dictionary: bytes) -> Column:
    """Tokens in a compressed frame, from the size that its header states."""

    @F.pandas_udf("long")
    def counted(frames: pd.Series) -> pd.Series:
        return frames.map(lambda f: zstandard.frame_content_size(f) // 4).astype("int64")

    return counted(F.col(frame))


def read_tokens(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and packed ``ids``.

    With ``doc_id`` only the segments that may hold it are read, and only its frames decompressed.
    A store whose dictionary isn't the one its segments were written with is refused.
    """
    header = spark.read.parquet(f"{folder}/header").first()
    dictionary, name = bytes(header["content"]), header["dictionary"]
    segments = spark.read.parquet(f"{folder}/segments")
    if doc_id is not None:
        segments = segments.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    segments = segments.join(spark.read.parquet(f"{folder}/parts"), "part")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        reader = zstandard.ZstdDecompressor(**shared)
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary != name:
                    raise ValueError(f"segment of part {row.part} was written with another dictionary")
                counts = np.asarray(row.counts, np.int64)
                starts = row.tokens_before + row.start_in_part + np.concatenate(([0], np.cumsum(counts)[:-1]))
                ends = np.append(row.offsets[1:], len(row.frames))
                ids = pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64")
                wanted = np.arange(len(ids)) if doc_id is None else np.flatnonzero((ids == doc_id).fillna(False))
                packed = [reader.decompress(row.frames[row.offsets[i] : ends[i]]) for i in wanted]
                yield pd.DataFrame({"doc_id": ids[wanted], "start": starts[wanted], "n_tokens": [len(p) // 4 for p in packed], "ids": packed})

    return segments.select("part", "start_in_part", "tokens_before", "dictionary", "doc_ids", "offsets", "counts", "frames").mapInPandas(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def stored_tokens(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the token store of all documents to a new folder, and list what it holds.

    ``ids_crc32`` is the checksum of a document's ids as they lie in the store.
    """
    folder = work_folder(spark, f"token_store/{uuid.uuid4().hex}", out)
    write_tokens(read_table(spark, location, "documents"), folder, read_tokenizer())
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
