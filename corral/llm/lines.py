"""Line dedup: remove lines that repeat others, exactly or within a few edits.

Copies are found by fingerprint. For the rest, each line has one segment more than the edits
allowed, so that of two near lines at least one segment of the shorter one is whole in the
longer one. Lengths fall into classes, each with its own segments. A line looks up the segments
of its own and the next lower class, at the few places to which edits may have moved them. What
is found with nearly the same length and letters is verified by a banded bit-parallel edit
distance. Where many lines share a segment, such pairs would far outnumber the lines, so there
the join itself compares the texts.

Of near lines the one with the smaller fingerprint has precedence. A line goes only if it is
near one that stays, so no line vanishes with all that is like it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corral.llm.fingerprints import _BYTES, Stretches, mix, pieces, text_bytes
from corral.session import cut_lineage

# Shorter lines, in characters, are near to others by chance; only their exact copies go.
LEAST_CHARS = 20
# One edit is allowed from the least length on, and one more whenever the length doubles, up to this.
MOST_EDITS = 3
# Bytes of words; a line without any, such as a lone bracket or a rule, is layout and stays.
_WORD = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
_INDEXED = np.uint64(1)  # the last bit of a line's key is free to mark its index entries
_KEYS_PIECE, _SEGMENTS_PIECE = 1 << 18, 1 << 20  # bytes of text worked on at a time
_REMEMBERED = 1 << 20  # lines that a task does not index again
_FIRST_BLOCK = 50  # lines, about
_TOGETHER = 5_000  # entries of one segment that a task compares with others; more are spread
_CROWD = 32  # entries of one segment from which on they carry their texts


def within_edits(a: str | bytes, b: str | bytes, most: int) -> bool:
    """Whether the edit distance of a and b is at most ``most``; only a band around the diagonal is computed."""
    if abs(len(a) - len(b)) > most:
        return False
    same = len(commonprefix((a, b)))
    pad = [None] * (most + 1)  # equal items in front keep the band inside both strings
    a, b = [*pad, *a[same:]], [*pad, *b[same:]]
    places: dict[str | int | None, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    width = 2 * most + 2
    full, top = (1 << width) - 1, 1 << width - 1
    up, down = full ^ (1 << width - most - 1) - 1, 0  # vertical steps of +1 and -1 in the band
    distance, edge = most, top >> 1
    for j, char in enumerate(b):
        shift = j + most - width + 1
        equal = places.get(char, 0)
        equal = (equal >> shift if shift >= 0 else equal << -shift) & full
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        right_up, right_down = (down | ~(diagonal | up)) & full, diagonal & up
        if j < len(a) - most:
            distance += not diagonal & top
            if distance > 2 * most + len(b) - len(a):  # more than the steps along the last row can take back
                return False
        else:
            distance += bool(right_up & edge) - bool(right_down & edge)
            edge >>= 1
        up, down = (right_down | ~(diagonal >> 1 | right_up)) & full, diagonal >> 1 & right_up
    return distance <= most


class _Lines:
    """The lines of some texts that have a word, and ``least`` characters or more."""

    def __init__(self, texts: pa.Array, least: int = 1):
        data, ends = text_bytes(texts)
        self._data = data
        breaks = np.flatnonzero(data == 10)
        start = np.unique(np.concatenate([ends[:-1], breaks + 1]))
        start = start[start < len(data)]
        stop = np.append(start, len(data))[1:]
        stop = stop - (data[stop - 1] == 10)
        self._chars = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # first byte of each character
        first, end = np.searchsorted(self._chars, start), np.searchsorted(self._chars, stop)
        word_bytes = np.zeros(len(data) + 1, np.int32)
        np.cumsum(_WORD[data], out=word_bytes[1:])
        wanted = (end - first >= least) & (word_bytes[stop] > word_bytes[start])
        self.first, self.size = first[wanted], (end - first)[wanted]  # in characters
        self.text = np.searchsorted(ends, start[wanted], "right") - 1
        self.number = (np.searchsorted(breaks, start[wanted]) - np.searchsorted(breaks, ends[self.text])).astype(np.int32)
        self._stretches = Stretches(_BYTES[data])
        self.keys = self.fingerprints(self.first, self.size) & ~_INDEXED

    def letters(self) -> np.ndarray:
        """For each line, how often its characters occur, in 32 groups by their first byte and modulo 4.

        Each count takes two bits, coded so that counts one apart differ in one bit. So an edit
        changes two bits at most.
        """
        size = self.size
        place = np.repeat(self.first - np.cumsum(size) + size, size) + np.arange(size.sum())
        groups = (self._data[self._chars[:-1]] & 31)[place] + np.repeat(np.arange(len(size)) * 32, size)
        counts = np.bincount(groups, minlength=32 * len(size)).reshape(-1, 32) % 4
        return np.bitwise_or.reduce((counts ^ counts >> 1) << np.arange(0, 64, 2), axis=1)

    def fingerprints(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Of the ``size`` characters from each of ``first`` on."""
        return self._stretches.of(self._chars[first], self._chars[first + size])


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for b in batches for piece in pieces(b, most=_KEYS_PIECE)):
        lines = _Lines(batch["text"])
        at = pa.array(lines.text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lines.keys.view(np.int64)), batch["doc_id"].take(at), batch["row_key"].take(at), pa.array(lines.number)],
            names=["line_key", "doc_id", "row_key", "number"],
        )


def classes(least: int, most: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """Length classes: first and last size, and the edits by which a line may differ from a shorter one in the class."""
    edits = 1
    while least <= longest:
        yield least, 2 * least - 1, min(edits, most)
        least, edits = 2 * least, edits + 1


def edits_allowed(size: int, least: int = LEAST_CHARS, most: int = MOST_EDITS) -> int:
    """Edits by which a line of ``size`` characters and a longer one may differ."""
    return max((edits for _, _, edits in classes(least, most, size)), default=0)


def _segments(least: int, most: int):
    """Index entries of each distinct line: segments of its own class, and where those of a shorter near line may be.

    Half of the segments are counted from the line's start, the others from its end. Edits are
    fewer than segments, so on one side they are too. There, let segment i, counted from 0, be the
    first one up to whose end there are no more than i edits. It is whole then, and there are
    exactly i edits before it and at most edits - i after it. So it has moved away from its side by i
    places at most, and towards it by no more than edits - i.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (piece for b in batches for piece in pieces(b, most=_SEGMENTS_PIECE)):
            lines = _Lines(batch["text"], least)
            _, distinct = np.unique(lines.keys, return_index=True)
            distinct = distinct[[key not in seen for key in lines.keys[distinct].tolist()]]
            seen = set() if len(seen) > _REMEMBERED else seen
            seen.update(lines.keys[distinct].tolist())
            size = lines.size[distinct]
            found = []
            for low, high, edits in classes(least, most, int(size.max(initial=0))):
                chosen = np.flatnonzero((size >= low) & (size <= high + edits))
                width = low // (edits + 1)
                for part in range(edits + 1):
                    from_end = part % 2
                    i = part // 2
                    for moved in range(-min(i, edits - i), i + 1):
                        away = i * width + moved
                        holding = chosen[size[chosen] >= away + width]
                        begin = size[holding] - away - width if from_end else away
                        grams = lines.fingerprints(lines.first[distinct[holding]] + begin, width)
                        indexed = (size[holding] <= high) & (moved == 0)
                        found.append((mix(grams ^ np.uint64(low * 64 + part)), holding, indexed))
            if found:
                gram, row, indexed = map(np.concatenate, zip(*found))
                columns = [gram.view(np.int64), lines.keys[distinct[row]].view(np.int64), indexed]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "line_key", "indexed"])

    return run


_PICKED = "line_key long, line string, size int, letters long, crowded boolean"


def _pick_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text, with what can be compared before their characters are."""
    for batch in (piece for b in batches for piece in pieces(b, most=_SEGMENTS_PIECE)):
        keys, picked, crowded = [], [], []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            split = text.as_py().split("\n")
            for w in wanted.as_py():
                keys.append(w["line_key"])
                picked.append(split[w["number"]])
                crowded.append(w["crowded"])
        texts = pa.array(picked, pa.string())
        lines = _Lines(texts)  # each of them has a word, so none is left out
        columns = [pa.array(keys, pa.int64()), texts, *map(pa.array, (lines.size.astype(np.int32), lines.letters())), pa.array(crowded, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, names=["line_key", "line", "size", "letters", "crowded"])


def _near(least: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["line_a"].to_pylist(), batch["line_b"].to_pylist())
            near = pa.array([within_edits(a, b, edits_allowed(min(len(a), len(b)), least, most)) for a, b in pairs], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch[c].filter(near) for c in ("a", "b")], names=["a", "b"])

    return run


def _may_be_near(least: int, most: int) -> str:
    """Of two entries with one segment, whether their lines may be near; if they carry their texts, whether they are."""
    edits = " + ".join(["1", *[f"CAST(least(own.size, other.size) >= {least << i} AS INT)" for i in range(1, most)]])
    return f"""own.line_key > other.line_key AND (own.indexed OR other.indexed) AND abs(own.size - other.size) <= {edits}
        AND (own.indexed OR own.size >= other.size) AND (other.indexed OR other.size >= own.size)
        AND bit_count(own.letters ^ other.letters) <= 2 * ({edits})
        AND (own.line IS NULL OR other.line IS NULL OR levenshtein(own.line, other.line, {most}) BETWEEN 0 AND {edits})"""


def _near_copies(docs: DataFrame, first: DataFrame, least: int, most: int) -> DataFrame:
    """Keys of the distinct lines that are near to one that stays.

    Lines are settled in blocks of their order, each eight times as large as all before it. Once
    a block is settled, all that is near to its lines is gone, so in a family of near lines few
    are left to meet the next, larger block. The result is that of settling line by line.
    """
    entries = docs.select("text").mapInArrow(_segments(least, most), "gram long, line_key long, indexed boolean")
    # There are many more entries than shared ones, so what is shuffled of each is two numbers.
    entries = entries.select("gram", F.col("line_key").bitwiseOR(F.col("indexed").cast("long")).alias("entry"))
    line_key, same = lambda entry: F.col(entry).bitwiseAND(F.lit(~int(_INDEXED))), Window.partitionBy("gram")
    entries = entries.select("*", *[of("entry").over(same).alias(of.__name__) for of in (F.count, F.min, F.max)])
    segments = entries.where(line_key("min") != line_key("max")).select(
        "gram",
        line_key("entry").alias("line_key"),
        (line_key("entry") != F.col("entry")).alias("indexed"),
        F.ceil(F.col("count") / _TOGETHER).cast("int").alias("slots"),
        (F.col("count") >= _CROWD).alias("crowded"),
    )
    segments = cut_lineage(segments.distinct(), "shared-segments")

    # The texts of all lines in question.
    found = segments.groupBy("line_key").agg(F.bool_or("crowded").alias("crowded"))
    wanted = first.join(found, "line_key").groupBy("row_key").agg(F.collect_list(F.struct("line_key", "number", "crowded")).alias("wanted"))
    lines = docs.join(wanted, "row_key").select("text", "wanted").mapInArrow(_pick_lines, _PICKED)
    lines = cut_lineage(lines, "lines-in-question")
    side = lambda of: lines.select(F.col("line_key").alias(of), F.col("line").alias(f"line_{of}"))

    carried = lines.select("line_key", "size", "letters", F.when(F.col("crowded"), F.col("line")).alias("line"))
    own = F.struct("line_key", "indexed", "size", "letters", F.when(F.col("crowded"), F.col("line")).alias("line")).alias("own")
    segments = segments.join(carried, "line_key").select("gram", "slots", own)
    share, all_gone = min(1.0, _FIRST_BLOCK / max(1, lines.count())), []
    while True:
        in_block = F.col("own.line_key") < int((share - 0.5) * 2**64) if share < 1 else F.lit(True)  # keys are spread evenly
        # A segment with many entries has its lines dealt over slots, each of which meets the whole block.
        dealt = segments.withColumn("slot", F.pmod("own.line_key", "slots").cast("int"))
        block = segments.where(in_block).select("gram", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"), F.col("own").alias("other"))
        pairs = dealt.join(block, ["gram", "slot"]).where(_may_be_near(least, most)).select(F.col("own.line_key").alias("a"), F.col("other.line_key").alias("b"))
        pairs = cut_lineage(pairs.distinct(), "line-pairs")
        near = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_near(least, most), "a long, b long")
        gone = _without_kept(cut_lineage(near, "near-lines"))
        all_gone.append(gone)
        if share == 1:
            return reduce(DataFrame.unionByName, all_gone)
        segments = cut_lineage(segments.where(~in_block).join(gone, F.col("own.line_key") == F.col("a"), "left_anti"), "open-segments")
        share = min(1.0, 8 * share)


def _without_kept(near: DataFrame) -> DataFrame:
    """Of lines joined by ``near`` (a, and b before it), those that go: near to a line that stays.

    In each round, lines with none before them stay and what is near them goes. Fingerprints
    order the lines at random, so the rounds grow with the logarithm of their number.
    """
    gone = near.select("a").limit(0)
    while not near.isEmpty():
        stay = near.select("b").join(near.select(F.col("a").alias("b")), "b", "left_anti").distinct()
        out = cut_lineage(near.join(stay, "b", "left_semi").select("a").distinct(), "removed-lines")
        gone = gone.unionByName(out)
        open_pairs = near.join(out, "a", "left_anti").join(out.select(F.col("a").alias("b")), "b", "left_anti")
        near = cut_lineage(open_pairs.select("a", "b"), "open-pairs")
    return gone


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_removed = [], [], []
        for text, removed in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
            lines = text.split("\n") if text is not None else []
            gone = set(removed or ())
            texts.append(text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone))
            n_lines.append(len(lines))
            n_removed.append(len(gone))
        columns = [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch["row"], *columns], names=["row", "text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Remove lines that repeat a line of the same or another document.

    Of equal lines the first one stays, by doc_id and place. Lines of ``least_chars`` characters
    or more also go if they are near to one that stays: within one edit, and one more whenever
    the length of the shorter line doubles, up to ``most_edits``. Shorter lines go only as exact
    copies, and lines without a word stay.

    ``docs`` needs doc_id and text; its rows and columns all stay, with the shortened text
    and n_lines and n_removed (which replace columns of these names). A text may end up
    empty; a NULL one stays NULL and has no lines.
    """
    if least_chars < 2 or most_edits < 1 or least_chars < most_edits:
        raise ValueError("lines must be longer than the edits allowed")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = keyed.select("doc_id", "row_key", "text")
    lines = cut_lineage(texts.mapInArrow(_line_keys, f"line_key long, doc_id {id_type}, row_key long, number int"), "lines")
    first = lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "row_key", "number")).alias("first"))
    first = cut_lineage(first.select("line_key", "first.row_key", "first.number"), "first-lines")
    near = cut_lineage(_near_copies(texts, first, least_chars, most_edits), "near-copies")
    kept = first.join(near, F.col("line_key") == F.col("a"), "left_anti")
    gone = lines.join(kept, ["line_key", "row_key", "number"], "left_anti")
    removed = gone.groupBy("row_key").agg(F.collect_set("number").alias("removed"))

    rest = F.struct(*[F.col(f"row.`{c}`") for c in docs.columns if c != "text"]).alias("row")
    joined = keyed.join(removed, "row_key", "left").select(rest, "text", "removed")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, text string, n_lines long, n_removed long"
    columns = [f"row.`{c}`" if c != "text" else "text" for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.mapInArrow(_rewrite, schema).select(*columns, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat others."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
