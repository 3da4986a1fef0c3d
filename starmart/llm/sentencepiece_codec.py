"""SentencePiece BPE encoding by a table of prefixes, and decoding.

BPE replaces the best pair of neighbours over and over.  The same pieces come
out of a single pass: for every prefix of a word the last piece of its
encoding is unique, so a table with one piece per prefix is enough.  An
automaton reports all pieces that end at a position; the right one is the one
whose left neighbour, the last piece of the prefix before it, is compatible
with it, that is, BPE would leave the two side by side.  The ids are then
recovered from the end of the word backwards.

Pieces never reach over the start of a word, so words are encoded one by one
and remembered, up to a fixed number of them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
# Words, and pairs of pieces, that a worker remembers, some 200 bytes each.
MAX_REMEMBERED = 300_000
# Texts converted at a time.
_ROWS = 500


class _Remembered(dict):
    """Results of a function, kept for the first keys asked for."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) < MAX_REMEMBERED:
            self[key] = value
        return value


class Codec:
    """Encoder and decoder for a BPE model with byte fallback that leaves texts as they are.

    ``model`` is the content of the model file.  Models that change texts
    before encoding, or whose pieces reach over word starts, are refused.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.library = library
        if library.normalize("  ﬁ A\t ") != f"{SPACE}{SPACE} ﬁ{SPACE}A\t{SPACE}":
            raise ValueError("the model changes texts before encoding them")
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_byte(i) or library.is_unknown(i)}
        ids_of = {library.id_to_piece(i): i for i in ids if i not in special and not library.is_unused(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids_of):
            raise ValueError("the model has pieces that reach over the start of a word")
        if any(character not in ids_of for piece in ids_of for character in piece):
            raise ValueError("the model has pieces with characters that are no pieces themselves")
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.ids = ids_of
        self.lengths = {i: len(piece) for piece, i in ids_of.items()}
        self.characters = {piece for piece in ids_of if len(piece) == 1}
        self.scores = {piece: library.get_score(i) for piece, i in ids_of.items()}
        self.runs = {len(piece): i for piece, i in ids_of.items() if not piece.strip(SPACE)}
        self.space = ids_of[SPACE]
        self.edges: dict[int, tuple[list, list]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in ids_of.items():
            if piece == SPACE or piece.strip(SPACE):
                edges = self._edges(piece)
                if edges:
                    self.edges[i] = edges
                    self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.compatible = _Remembered(self._stay_apart)
        self.words = _Remembered(self._encode_word)

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last part of a piece grow while BPE builds it.

        Each is a list of (part, score of the merge that makes the next part),
        ending with the piece itself.  None if BPE never builds the piece.
        """
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            merged = [self.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(merged)
            if best == float("-inf"):
                return None
            at = merged.index(best)
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (piece, float("-inf"))], [*right, (piece, float("-inf"))]

    def _stay_apart(self, pair: int) -> bool:
        """Whether BPE leaves two pieces side by side when it encodes both together.

        ``pair`` has the first piece's id in the bits from 32 on, the second's below.

        The parts that touch grow as their merges come up, better scores
        first.  If the touching parts have a better merge with each other at
        any time, the boundary doesn't hold.
        """
        ends, starts = self.edges[pair >> 32][1], self.edges[pair & 0xFFFFFFFF][0]
        i = j = 0
        while True:
            (end, end_grows), (start, start_grows) = ends[i], starts[j]
            across = self.scores.get(end + start)
            # Of equal merges the leftmost comes first.
            if across is not None and across > end_grows and across >= start_grows:
                return False
            if end_grows == start_grows == float("-inf"):
                return True
            if end_grows >= start_grows:
                i += 1
            else:
                j += 1

    def _encode_known(self, word: str) -> list[int]:
        """Ids of a word whose characters are all pieces."""
        # last[n] is the last piece of the first n characters; nothing precedes the first.
        last = [-1] + [0] * len(word)
        compatible = self.compatible.__getitem__
        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            if last[end]:
                continue
            previous = last[end - length]
            if previous > 0 and not compatible(previous << 32 | piece):
                continue
            last[end] = piece
        ids, at, lengths = [], len(word), self.lengths
        while at:
            piece = last[at]
            ids.append(piece)
            at -= lengths[piece]
        ids.reverse()
        return ids

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word with the mark of its start, packed as 32-bit integers."""
        marked, ids, known = SPACE + word, [], 0
        if self.characters.issuperset(marked):
            return array("i", self._encode_known(marked)).tobytes()
        for at, character in enumerate(marked):
            if character not in self.ids:
                if at > known:
                    ids += self._encode_known(marked[known:at])
                ids += [self.byte_ids[byte] for byte in character.encode("utf-8")]
                known = at + 1
        if known < len(marked):
            ids += self._encode_known(marked[known:])
        return array("i", ids).tobytes()

    def _encode_spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces: neighbours merge from the left while a piece has their length."""
        lengths: list[int] = []
        for _ in range(count):
            lengths.append(1)
            while len(lengths) > 1 and lengths[-2] + lengths[-1] in self.runs:
                lengths[-2:] = [lengths[-2] + lengths[-1]]
        return [self.runs[length] for length in lengths]

    def encode_packed(self, text: str) -> bytes:
        """The ids of :meth:`encode` as 32-bit integers."""
        if not text:
            return b""
        words = text.replace(SPACE, " ").split(" ")
        encoded = map(self.words.__getitem__, words)
        if "" not in words:
            return b"".join(encoded)
        # Single spaces before a word, or at the end, merge with each other.
        space, joined, spaces = array("i", [self.space]).tobytes(), [], 0
        for ids in encoded:
            if ids.startswith(space):
                spaces += 1
                ids = ids[len(space) :]
                if not ids:
                    continue
            joined += (array("i", self._encode_spaces(spaces)).tobytes(), ids)
            spaces = 0
        return b"".join((*joined, array("i", self._encode_spaces(spaces)).tobytes()))

    def encode(self, text: str) -> list[int]:
        """The ids the library's own encoder gives, without begin or end."""
        return array("i", self.encode_packed(text)).tolist()


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _with_columns(rows: DataFrame, column: str, added: dict[str, DataType], convert) -> DataFrame:
    """``rows`` with columns added at the end, made from ``column`` by a function on Arrow arrays."""
    kept = [name for name in rows.columns if name not in added]
    chosen = rows.select(*[F.col(f"`{name}`") for name in kept], F.col(column).alias("_input"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                made = convert(part.column(len(kept)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=[*kept, *added])

    schema = StructType([*chosen.schema.fields[:-1], *(StructField(name, kind) for name, kind in added.items())])
    return chosen.mapInArrow(run, schema)


def encode_texts(
    docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with column ``ids``, the ids of every whole text; no ids for NULL and empty texts.

    ``decoded`` names a further column with the text that the ids decode to, to
    check an encoding in the same pass.  Existing columns of these names are
    replaced; rows and other columns stay.
    """
    added = {ids: ArrayType(IntegerType())} | ({decoded: StringType()} if decoded else {})

    def convert(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(model)
        packed = [codec.encode_packed(x.as_py() or "") for x in texts]
        ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
        made = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))]
        if decoded:
            made.append(pa.array((codec.library.decode(array("i", x).tolist()) for x in packed), pa.string()))
        return made

    return _with_columns(docs, text, added, convert)


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with column ``text``, decoded from ``ids``; NULL ids give empty text."""

    def convert(lists: pa.Array) -> list[pa.Array]:
        decode = _decoder(model).decode
        found = (decode([] if x.values is None else x.values.to_numpy().tolist()) for x in lists)
        return [pa.array(found, pa.string())]

    return _with_columns(rows, ids, {text: StringType()}, convert)
