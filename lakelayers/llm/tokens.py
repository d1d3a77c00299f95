"""Token ids of texts, flat token files, and token counts read back from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.llm.stored import store
from lakelayers.sinks import storage

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

def chunks_of(text: bytes) -> list[bytes]:
    """Parts of a text between white space, lower-cased where that can't turn text into a special token."""
    return (text if b"<|" in text else text.translate(_LOWER)).split()


class ChunkEncoder:
    """Encodes UTF-8 texts, running the tokenizer once per distinct chunk.

    For tokenizers that lower-case, drop white space and split letters from other
    characters, the ids of a text are those of its chunks in a row. The memory of
    known chunks is emptied when it holds `most`, which costs time only.
    """

    def __init__(self, path: str, literal: bool, most: int = 700_000) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = literal
        # Words that are normalised and in one piece already need the vocabulary's merges alone.
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, chunks: set[bytes]) -> None:
        plain, other = [], []
        for chunk in chunks:
            word = chunk.decode("utf-8", "replace")
            parts = [word[:-1], word[-1]] if word[-1] in ".," else [word]
            simple = parts[0].isalpha() and word == word.lower() and max(word) < "\u0180"
            (plain if simple else other).append((chunk, parts if simple else [word]))
        for tokenizer, found in ((self.merges, plain), (self.tokenizer, other)):
            if not found:
                continue
            encoded = tokenizer.encode([w for _, parts in found for w in parts], is_pretokenized=True, add_special_tokens=False)
            of_part = np.repeat(np.arange(len(found)), [len(parts) for _, parts in found])
            lengths = np.bincount(of_part[np.array(encoded.word_ids, np.int64)], minlength=len(found))
            self.known.update(zip((c for c, _ in found), range(len(self.known), len(self.known) + len(found))))
            self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        split = [chunks_of(t) for t in texts]
        new = set(chain.from_iterable(split)) - self.known.keys()
        if new and len(self.known) + len(new) > self.most:
            self.forget()
            new = set(chain.from_iterable(split))
        if new:
            self.learn(new)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        first, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(flat, ends[np.cumsum([len(s) for s in split])[:-1]])


@lru_cache(maxsize=2)
def _encoder(path: str, literal: bool) -> ChunkEncoder:
    """One encoder per worker process, so that known chunks last from batch to batch."""
    return ChunkEncoder(path, literal)


def _groups(texts: pd.Series, most: int = 1 << 21) -> Iterator[list[bytes]]:
    """Runs of texts of up to `most` bytes together; a longer text is a run of its own."""
    run: list[bytes] = []
    held = 0
    for text in texts:
        text = text or b""
        if run and held + len(text) > most:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def token_ids(text: Column, tokenizer_file: str, end_id: int | None = None, dtype: str = "<u4", literal: bool = False) -> Column:
    """Binary column with a text's ids as little-endian integers, followed by `end_id` if given.

    `tokenizer_file` must lie at that path on every executor. Null texts count as
    empty. With `literal`, names of special tokens in a text are ordinary text.
    """
    tail = b"" if end_id is None else np.array([end_id], dtype).tobytes()

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        encoder = _encoder(tokenizer_file, literal)
        return pd.Series([ids.astype(dtype).tobytes() + tail for run in _groups(texts) for ids in encoder.encode(run)], dtype=object)

    return of(text.cast("binary"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write flat token files: 16-bit ids, `end_id` after every document, no index.

    Each task writes one file below `stream=tokens` and one of the same name
    below `stream=names` with the documents' ids in the same order, both
    separated by `end_id`. Nothing is shuffled.
    """
    end = np.array([end_id], "<u2").tobytes()
    rows = docs.select(
        F.monotonically_increasing_id().alias("at"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
        token_ids(F.col(text_col), tokenizer_file, dtype="<u2", literal=True).cast("string").alias("ids"),
    )
    both = rows.select("at", F.expr("stack(2, 'tokens', ids, 'names', name) AS (stream, value)"))
    both = both.sortWithinPartitions("stream", "at").select("value", "stream")
    both.write.partitionBy("stream").option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1")).text(path)


def document_lengths(ids: np.ndarray, end_id: int, block: int = 1 << 20) -> np.ndarray:
    """Tokens of each document in a flat stream, without the separators.

    Blocks are searched one by one; what a block leaves after its last separator
    is carried into the first document that ends in a later block. Ids after the
    last separator are a document of their own.
    """
    found, carried = [], 0
    for at in range(0, len(ids), block):
        part = ids[at : at + block]
        ends = np.flatnonzero(part == end_id)
        if len(ends):
            lengths = np.diff(ends, prepend=-1) - 1
            lengths[0] += carried
            found.append(lengths)
            carried = len(part) - 1 - int(ends[-1])
        else:
            carried += len(part)
    return np.concatenate([*found, [carried] if carried else []]).astype(np.int64)


def read_pieces(spark: SparkSession, path: str, end_id: int, value: Column) -> DataFrame:
    """`value` of every piece between separators: file, number (of the piece in its file, from 0), value.

    Files are read in ranges, each by a task of its own, so they may have any size.
    A piece belongs to the range in which it begins; the pieces of the ranges
    before are summed up to number it.
    """
    end = np.array([end_id], "<u2").tobytes().decode("latin-1")
    pieces = spark.read.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)
    place = F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start")
    pieces = store(pieces.select(*place, F.monotonically_increasing_id().alias("at"), value.alias("value")), "pieces")
    ranges = pieces.groupBy("file", "start").agg(F.min("at").alias("first"), F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("file").orderBy("start")) - F.col("pieces")
    ranges = ranges.select("file", "start", (before - F.col("first")).alias("shift"))
    return pieces.join(ranges, ["file", "start"]).select("file", (F.col("at") + F.col("shift")).alias("number"), "value")


def token_counts(spark: SparkSession, path: str, end_id: int) -> DataFrame:
    """Count tokens per document in files of `write_token_files`: name (null if it had none), n_tokens.

    Files are read in ranges if the low byte of `end_id` is 255, as no id below
    65,280 has that as its high byte and separators can't be mistaken. With other
    separators a task holds one file at a time, which should stay well below 2 GB.
    A folder to which no documents were written has no counts.
    """
    if not storage._exists(spark, f"{path}/stream=tokens"):
        return spark.createDataFrame([], "name string, n_tokens long")
    if end_id % 256 == 255:
        # The reader drops three bytes that look like a byte order mark from the start of a file.
        tokens = read_pieces(spark, f"{path}/stream=tokens", end_id, F.expr("CAST((octet_length(value) + 3 * (octet_length(value) % 2)) DIV 2 AS LONG)"))
        names = read_pieces(spark, f"{path}/stream=names", end_id, F.nullif("value", F.lit("")))
        return names.withColumnRenamed("value", "name").join(tokens, ["file", "number"]).select("name", F.col("value").alias("n_tokens"))
    end = np.array([end_id], "<u2").tobytes()

    def files(stream: str, kind: str, read: Callable[[bytes], list]) -> DataFrame:
        # Column batches would hold many whole files at once; this hands them over one by one.
        found = spark.sparkContext.binaryFiles(f"{path}/stream={stream}")
        return spark.createDataFrame(found.map(lambda f: (f[0].rsplit("/", 1)[-1], read(f[1]))), f"file string, {stream} array<{kind}>")

    tokens = files("tokens", "long", lambda f: document_lengths(np.frombuffer(f, "<u2"), end_id).tolist())
    names = files("names", "string", lambda f: [n.decode() or None for n in f.split(end)[:-1]])
    return tokens.join(names, "file").select(F.inline(F.arrays_zip("names", "tokens"))).toDF("name", "n_tokens")
