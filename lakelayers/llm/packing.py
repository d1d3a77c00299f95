"""Best-fit packing of documents into fixed-length training sequences.

The packing is planned over the histogram of lengths, which has at most one line
per possible length however many documents there are. Documents then take the
planned places by their rank among those of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.llm.stored import store
from lakelayers.llm.tokens import token_ids


def cut(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, text_col: str = "text", id_bytes: int = 4) -> DataFrame:
    """Tokenise documents and cut those longer than `capacity`.

    Replaces the text by piece (from 0), start (ids before the piece), length
    and ids (little-endian, `id_bytes` each). Every document ends with `end_id`, so a null
    or empty text gives one piece of length 1.
    """
    ids = docs.withColumn(text_col, token_ids(F.col(text_col), tokenizer_file, end_id, f"<u{id_bytes}"))
    piece = f"""transform(sequence(0, CAST((length({text_col}) / {id_bytes} - 1) / {capacity} AS int)), i -> named_struct(
        'piece', i, 'start', CAST(i AS long) * {capacity}, 'ids', substring({text_col}, i * {id_bytes * capacity} + 1, {id_bytes * capacity})))"""
    others = [c for c in docs.columns if c not in (text_col, "piece", "start", "length", "ids")]
    pieces = ids.select(*others, F.expr(f"inline({piece})"))
    return pieces.withColumn("length", (F.length("ids") / id_bytes).cast("long"))


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: (length, first_rank, last_rank, sequence, each, offset).

    From the longest length down, pieces go where they leave the least room, as
    many of them as fit. A line covers a run of sequences filled alike: its
    pieces, by rank, go `each` to a sequence from `sequence` on, starting at
    `offset`.
    """
    lines, opened = [], 0
    runs: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and how many
    rooms: list[int] = []

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            if not runs.setdefault(room, []):
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                put(capacity, opened, n)
                opened += n
                at = len(rooms) - 1
            room = rooms[at]
            first, n = runs[room].pop()
            if not runs[room]:
                rooms.pop(at)
            each = min(room // length, left)
            used = min(n, left // each)
            lines.append((length, rank, rank + used * each - 1, first, each, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, n - used)
            rank += used * each
            left -= used * each
    return lines


def pack(pieces: DataFrame, capacity: int = 2048, order: Column | None = None, spread: int = 64) -> DataFrame:
    """Add sequence_id and offset to rows with a length from 1 to `capacity`.

    All other columns are kept; earlier ones of these names are replaced. Ranks within a length are counted in `spread`
    parts and offset by the parts before, so a length that a third of all rows
    share is not ordered in one task. `order` (default: all columns) decides
    parts and ranks; rows that tie in it are interchangeable.
    """
    key = F.struct(*pieces.columns) if order is None else order
    rows = pieces.select(F.struct(*pieces.columns).alias("row"), F.col("length").cast("long").alias("length"), key.alias("key"))
    counts = rows.groupBy("length").count().collect()
    lines = plan({r["length"]: r["count"] for r in counts}, capacity)
    planned = pieces.sparkSession.createDataFrame(lines, "at_length long, first_rank long, last_rank long, first_sequence long, each long, first_offset long")
    parted = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    ranked = parted.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("key")) - 1)
    ranked = ranked.join(offsets, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    within = F.col("rank") - F.col("first_rank")
    on = (F.col("length") == F.col("at_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    return ranked.join(F.broadcast(planned), on).select(
        *[F.col(f"row.{c}") for c in pieces.columns if c not in ("sequence_id", "offset")],
        (F.col("first_sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("each") * F.col("length")).alias("offset"),
    )


def sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = 2
) -> DataFrame:
    """Packed training sequences: sequence_id, length, ids and doc_ids, the documents in it in order.

    Token ids are little-endian with `id_bytes` each; two bytes hold vocabularies
    of up to 65,536 and halve what is shuffled. Gathers at most `capacity` tokens per group.
    """
    pieces = store(cut(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), tokenizer_file, capacity, end_id, id_bytes=id_bytes), "pieces")
    packed = pack(pieces, capacity, F.struct("id", "piece", F.crc32("ids")))
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "id")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id",
        "length",
        F.expr("aggregate(parts, CAST('' AS binary), (all, p) -> concat(all, p.ids))").alias("ids"),
        F.col("parts.id").alias("doc_ids"),
    )
