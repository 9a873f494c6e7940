"""SentencePiece BPE encoding and decoding by streaming Viterbi search.

A BPE encoding has a local form: a sequence of pieces is the encoding of a
text exactly if every two neighbours are themselves the encoding of their
joined text.  So each prefix of a text has one last piece, and the encoding is
the path of these backpointers from the end.  The search keeps only a window
of positions: a new piece can reach back no further than the longest piece, so
once the paths from all positions in that reach meet in one boundary, the ids
before it are final and are written out.

No piece of the vocabularies in question continues past a word into the next
space, hence every space run starts a new segment where all paths meet.
Segments repeat a lot, so many texts are encoded together and each distinct
segment of theirs is searched once.  This goes in alphabetical order, for then
a small memo of the ids of beginnings serves the segments that begin alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"  # how the vocabulary writes a space
_WORD_START = re.compile(r"(?<=[^ ]) ")
#: Bytes of text that are encoded together: enough for most segments to repeat, and small beside a batch.
TOGETHER = 8_000_000


def read_model(path: str) -> bytes:
    """The bytes of a ``.model`` file, to be shipped to the executors with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def pre_tokens(text: str) -> list[str]:
    """The text cut before each run of spaces that follows a word, less one space per cut.

    Encoding puts a space before the text, so every pre-token has lost exactly
    one leading space; an empty one stands for a lone space at the end of the text.
    """
    text = text.replace(SPACE, " ")
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return _WORD_START.split(text)
    return text.split(" ")


def _pre_tokens_of_all(texts: pa.Array) -> pa.ListArray:
    """``pre_tokens`` of each text; no text may be empty."""
    texts = pc.replace_substring(texts, SPACE, " ")
    # No text holds the vocabulary's space sign any more, so it can mark the cuts.
    return pc.split_pattern(pc.replace_substring_regex(texts, "([^ ]) ", rf"\1{SPACE}"), SPACE)


class PieceCodec:
    """Encodes and decodes with the vocabulary of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes, memo_size: int = 100_000):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text_of: list[str | None] = []
        self.byte_of: dict[int, int] = {}
        self.id_of: dict[str, int] = {}
        self.score: dict[str, float] = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i).replace(SPACE, " ")
            special = sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)
            if sp.is_byte(i):
                self.byte_of[i] = int(piece[3:5], 16)
            elif not special:
                self.id_of[piece] = i
                self.score[piece] = sp.get_score(i)
            self.text_of.append(None if special or sp.is_byte(i) else piece)
        self.byte_id = {b: i for i, b in self.byte_of.items()}
        self.longest = max(map(len, self.id_of))
        sizes: dict[str, set[int]] = {}
        for piece in self.id_of:
            if len(piece) > 1:
                sizes.setdefault(piece[-2:], {1}).add(len(piece))
        #: Lengths of the pieces that end in these two characters, longest first.
        self.sizes = {end: tuple(sorted(found, reverse=True)) for end, found in sizes.items()}
        self._fits = lru_cache(memo_size)(self._fits)
        self._short_ids = lru_cache(10_000)(self._short_ids)  # many times the beginnings of one short segment

    def _merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the neighbours with the best score, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before`` ("" at the start of a segment)."""
        return self._merge(before + piece) == ([before, piece] if before else [piece])

    def _ids(self, piece: str) -> list[int]:
        known = self.id_of.get(piece)
        return [known] if known is not None else [self.byte_id[b] for b in piece.encode("utf-8")]

    def _short_ids(self, text: str) -> tuple[int, ...]:
        """Ids of a short segment or the beginning of one: those of the text before its last piece, and that piece."""
        if not text:
            return ()
        for size in self.sizes.get(text[-2:], (1,)):
            piece = text[-size:]
            if piece in self.id_of:
                before = self._short_ids(text[:-size])
                # Bytes stand for a character that is in no piece, so what follows them starts anew.
                if self._fits(self.text_of[before[-1]] or "" if before else "", piece):
                    return *before, self.id_of[piece]
        return *self._short_ids(text[:-1]), *self._ids(text[-1])

    def _last_piece(self, segment: str, end: int, last: dict[int, str]) -> str | None:
        """The piece in which the encoding of ``segment[:end]`` ends, from the kept positions in ``last``."""
        known = last.get(end)
        if known is not None or end <= 0:
            return known
        for size in self.sizes.get(segment[end - 2:end], (1,)):
            if size <= end:
                piece = segment[end - size:end]
                if size == 1 or piece in self.id_of:
                    before = self._last_piece(segment, end - size, last)
                    if before is not None and self._fits(before, piece):
                        last[end] = piece
                        return piece
        return None

    def stream(self, segment: str) -> Iterator[list[int]]:
        """Ids of a segment in batches, each as soon as no later character can change it."""
        last = {0: ""}  # position: the piece that ends there, for positions that can still matter
        done, n, reach = 0, len(segment), self.longest
        for end in range(1, n + 1):
            self._last_piece(segment, end, last)
            if end == n or end - done > 4 * reach:
                heads = {end} if end == n else set(range(end - reach + 1, end + 1))
                while len(heads) > 1:  # walk back the furthest path until all have met
                    head = max(heads)
                    heads.discard(head)
                    heads.add(head - len(last[head]))
                boundary = at = heads.pop()
                if boundary > done:
                    path = []
                    while at > done:
                        path.append(last[at])
                        at -= len(last[at])
                    yield list(chain.from_iterable(map(self._ids, reversed(path))))
                    done = boundary
                    last = {k: v for k, v in last.items() if k >= done}

    def segment_ids(self, pre_token: str) -> tuple[int, ...]:
        segment = " " + pre_token
        if len(segment) <= 4 * self.longest:  # within one window
            return self._short_ids(segment)
        return tuple(chain.from_iterable(self.stream(segment)))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for null and empty texts."""
        filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
        words = _pre_tokens_of_all(texts.filter(filled))
        places = words.flatten().dictionary_encode()
        order = pc.sort_indices(places.dictionary)
        found = [self.segment_ids(w.as_py()) for w in places.dictionary.take(order)]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(found), np.int32, ends[-1]))
        ids = ids.take(pc.sort_indices(order).take(places.indices))
        n_words = np.zeros(len(texts) + 1, np.int64)
        n_words[1:][filled.to_numpy(zero_copy_only=False)] = pc.list_value_length(words)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.cumsum(n_words))), ids.values)

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([text], pa.string())).values.to_numpy()

    def decode(self, ids) -> str:
        """The text of the ids; bytes that are not valid UTF-8 become U+FFFD."""
        pieces = list(map(self.text_of.__getitem__, ids))
        out, pending = ([], bytearray()) if None in pieces else (pieces, b"")
        for i, piece in zip(ids, pieces) if out is not pieces else ():
            if piece is not None:
                if pending:
                    out.append(pending.decode("utf-8", "replace"))
                    pending.clear()
                out.append(piece)
            elif i in self.byte_of:
                pending.append(self.byte_of[i])
        if pending:
            out.append(pending.decode("utf-8", "replace"))
        text = "".join(out)
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec_for(model: bytes) -> PieceCodec:
    """One codec per Python process, so that tasks on the same worker share its memo."""
    return PieceCodec(model)


def _schema_with(df: DataFrame, keep: list[str], *added: T.StructField) -> T.StructType:
    return T.StructType([df.schema[c] for c in keep] + list(added))


def encode_texts(docs: DataFrame, model: bytes, keep: list[str], text_col: str = "text",
                 verify_col: str | None = None) -> DataFrame:
    """``keep`` columns plus ``ids`` (array<int>), without begin or end ids.

    A null or empty text has no ids.  Repeated rows stay repeated.  Other
    columns of ``docs`` are left out, so none can clash with ``ids``.
    ``verify_col``, if given, is added and tells whether the ids decode to the text.
    """
    if taken := {"ids", verify_col} & set(keep):
        raise ValueError(f"docs already has {sorted(taken)}; rename or leave out")
    added = [T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)]
    if verify_col:
        added.append(T.StructField(verify_col, T.BooleanType(), False))
    schema = _schema_with(docs, keep, *added)

    def run(batches):
        codec = codec_for(model)
        for whole in batches:
            rows = max(1, whole.num_rows * TOGETHER // max(1, whole.nbytes))
            for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                texts = batch.column(batch.num_columns - 1)
                results = [codec.encode_all(texts)]
                if verify_col:  # one text at a time is a Python string
                    same = [codec.decode(ids.values.to_numpy().tolist()) == (text.as_py() or "")
                            for ids, text in zip(results[0], texts)]
                    results.append(pa.array(same, pa.bool_()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *results], names=schema.names)

    return docs.select(*keep, docs[text_col].alias("__text")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model: bytes, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """``keep`` columns plus ``decoded``, the text of the ids (null ids: empty)."""
    schema = _schema_with(encoded, keep, T.StructField("decoded", T.StringType(), False))

    def run(batches):
        codec = codec_for(model)
        for batch in batches:
            texts = [codec.decode(i or ()) for i in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=schema.names)

    return encoded.select(*keep, encoded[ids_col].alias("__ids")).mapInArrow(run, schema)
