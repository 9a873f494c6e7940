"""Packing token sequences into as few training sequences as possible.

Texts become pieces of at most ``capacity`` tokens, and pieces are packed by
minimum bin slack: a bin starts with the longest piece left, a subset-sum search
over the lengths still available fills it as far as possible, and the pieces
used are removed.  Only lengths matter for this, so the search runs on the
number of pieces of each length, at most ``capacity`` numbers however large the
corpus is, and repeats a filling as often as its lengths last.  Every piece
then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.storage import write_intermediate

MEMO_WORDS = 300_000
_LATIN_END = "ɐ"  # letters below are letters in every Unicode version
# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as U+0100 onwards.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordEncoder(dict):
    """Ids of a tokenizer that drops white space, remembered word by word.

    Equal to encoding the text as a whole, since no token spans a space or a
    line end.  The memo maps words to little-endian unsigned 32-bit ids; a full
    one retires, and words still in use come back from it.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode_word(word)
        self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[-2:-1].isalpha() and word[-2] < _LATIN_END:
            return self[word[:-1]] + self[word[-1]]
        if word.isalpha() and max(word) < _LATIN_END:  # one pre-token, which the model takes as bytes
            lower = word.lower()
            if lower != word:
                return self[lower]
            ids = [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_SIGNS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if len(self) > MEMO_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, keep: list[str], text_col: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``keep`` columns plus ``piece``, ``start``, ``length`` and ``ids`` of every piece of every text.

    A text's ids are followed by ``end_id``; only texts longer than
    ``capacity`` are cut.  ``ids`` holds little-endian unsigned 32-bit numbers.
    A null or empty text is one piece with the end id alone.  Repeated rows
    give pieces each; an empty table gives an empty one.
    """
    kept = [f"kept_{i}" for i in range(len(keep))]
    rows = docs.select(*[docs[c].alias(k) for c, k in zip(keep, kept)], docs[text_col].alias("text"))
    schema = T.StructType([*[rows.schema[k] for k in kept], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end, width = struct.pack("<I", end_id), 4 * capacity

    def run(batches):
        encoder = _encoder(model.value)
        for pdf in batches:
            for at in range(0, len(pdf), 256):
                part = pdf.iloc[at:at + 256]
                row, piece, ids = [], [], []
                for i, text in enumerate(part["text"]):
                    found = encoder.encode(text or "") + end
                    for k, cut in enumerate(range(0, len(found), width)):
                        row.append(i)
                        piece.append(k)
                        ids.append(found[cut:cut + width])
                piece = np.array(piece, np.int32)
                yield part[kept].iloc[row].assign(piece=piece, start=piece.astype(np.int64) * capacity,
                                                  length=[len(x) // 4 for x in ids], ids=ids)

    return rows.mapInPandas(run, schema).select(*[F.col(k).alias(c) for c, k in zip(keep, kept)],
                                                "piece", "start", "length", "ids")


def _fullest(counts: dict[int, int], lengths: list[int], capacity: int) -> dict[int, int]:
    """The copies of each length that fill one bin best, the longest available length included.

    Bit s of ``reach`` says that the lengths looked at so far can sum to s.
    """
    combination = {lengths[0]: 1}
    room = capacity - lengths[0]
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        if reach >> room & 1:
            break
        left = min(counts[length] - combination.get(length, 0), room // length)
        copies = 1
        while left > 0:  # 1, 2, 4, ... copies make up every number of them
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & mask
            left -= copies
            copies *= 2
    total = reach.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            combination[length] = combination.get(length, 0) + copies
    return combination


def minimum_bin_slack(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings, each as often as it is repeated, that use up ``counts`` pieces of every length."""
    counts = {length: n for length, n in counts.items() if n}
    lengths = sorted(counts, reverse=True)
    fillings = []
    while lengths:
        combination = _fullest(counts, lengths, capacity)
        times = min(counts[length] // copies for length, copies in combination.items())
        fillings.append((times, combination))
        for length, copies in combination.items():
            counts[length] -= times * copies
        lengths = [length for length in lengths if counts[length]]
    return fillings


def _places(fillings: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """Runs of places: the ranks of a length from ``first`` on go to ``times`` sequences in turn."""
    rows, used, sequence = [], {}, 0
    for times, combination in fillings:
        offset = 0
        for length, copies in combination.items():
            rows.append((length, used.get(length, 0), times, sequence, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"], dtype="int64") \
        .sort_values(["length", "first"])


def pack_pieces(pieces: DataFrame, length_col: str = "length", capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most ``capacity``.

    Lengths are whole numbers from 1 to ``capacity``; others, null too, raise
    an error.  Columns named ``sequence_id`` or ``offset`` are replaced.  An
    empty table stays empty.
    """
    bad = F.raise_error(F.concat(F.lit(f"length is not from 1 to {capacity}: "), F.col(length_col).cast("string")))
    length = F.when(F.col(length_col).between(1, capacity), F.col(length_col)).otherwise(bad).cast("long")
    # A length may hold a third of all pieces: they are ranked within the task that wrote them, and
    # tasks are put in order by their counts.
    group = ["_length", "_part"]
    rows = write_intermediate(pieces.select("*", length.alias("_length"), F.spark_partition_id().alias("_part")),
                              "pieces")
    counts = write_intermediate(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    by_length = {r["_length"]: r["n"] for r in counts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(minimum_bin_slack(by_length, capacity))
    starts = (places["length"].to_numpy() << 48) + places["first"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = places.iloc[np.searchsorted(starts, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1]
        copy, turn = np.divmod(rank.to_numpy() - at["first"].to_numpy(), np.maximum(at["times"].to_numpy(), 1))
        return pd.DataFrame({"sequence_id": at["sequence"].to_numpy() + turn,
                             "offset": at["offset"].to_numpy() + copy * length.to_numpy()})

    before = counts.select(*group, (F.sum("_n").over(Window.partitionBy("_length").orderBy("_part"))
                                    - F.col("_n")).alias("_before"))
    nth = F.row_number().over(Window.partitionBy(*group).orderBy(F.lit(0)))
    placed = (rows.withColumn("_nth", nth).join(before, group)
              .withColumn("_place", place("_length", F.col("_before") + F.col("_nth") - 1)))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")


def joined_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the ``ids`` of its pieces in their order, ready for training."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))
