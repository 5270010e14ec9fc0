"""Documents rearranged so that a model learns to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_SLICE = 1 << 24  # bytes of text marked together; a longer text is marked alone


def _each(byte: int) -> np.uint64:
    """``byte`` in every byte of a word."""
    return np.uint64(byte * 0x0101010101010101)


_HIGH = _each(0x80)


def white_space(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a blank or one of 0x09 to 0x0D.

    The sums stay below 256 in every byte, so none carries into the next.
    """
    low = words & ~_HIGH
    other_than_blank = (low ^ _each(0x20)) + _each(0x7F)
    from_tab, after_return = low + _each(0x80 - 0x09), low + _each(0x80 - 0x0E)
    return (~other_than_blank | (from_tab & ~after_return)) & ~words & _HIGH


class UnitEnds:
    """Where units end in texts that stand one after another in ``data``.

    A unit is a word with the white space before it; white space at the end of a text
    is a unit of its own. Text i is ``data[bounds[i]:bounds[i + 1]]``. Units never
    cut a character, as white space is ASCII.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        padded = np.full((len(data) // 8 + 2) * 8, 0x20, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        space = white_space(words)
        before_space = space >> np.uint64(8)
        before_space[:-1] |= (space[1:] & np.uint64(0x80)) << np.uint64(56)
        self._ends = before_space & ~space
        last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        np.bitwise_or.at(self._ends, last >> 3, np.uint64(0x80) << (8 * (last & 7)).astype(np.uint64))
        self._up_to = np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)
        self._bounds, self._before = bounds, self._rank(bounds)
        self.number = np.diff(self._before)

    def _rank(self, at: np.ndarray) -> np.ndarray:
        """Ends before each byte position."""
        word = at >> 3
        below = (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return self._up_to[word] - np.bitwise_count(self._ends[word] & ~below)

    def after(self, units: np.ndarray) -> np.ndarray:
        """Bytes of each text up to the end of its first ``units[i]`` units."""
        wanted = np.maximum(self._before[:-1] + units, 1)
        word = np.searchsorted(self._up_to, wanted)
        ends = self._ends[word]
        nth = (wanted - self._up_to[word] + np.bitwise_count(ends)).astype(np.uint64)
        counted = (ends >> np.uint64(7)) * _each(1)  # in every byte, the ends up to it
        reached = ((counted | _HIGH) - nth * _each(1)) & _HIGH
        position = 8 * word + 9 - np.bitwise_count(reached)
        return np.where(units > 0, position - self._bounds[:-1], 0)


def cut_points(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of units n, and the bytes before and up to the end of its middle.

    The middle lies between ``first % (n + 1)`` and ``second % (n + 1)`` units, in
    whichever order. A null text has no units.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    parts, low = [], 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + _SLICE, "right")) - 1)
        here = bounds[low:high + 1]
        ends = UnitEnds(data[here[0]:here[-1]], here - here[0])
        draws = np.sort(np.stack([first[low:high], second[low:high]]) % (ends.number + 1), axis=0)
        parts.append((ends.number, ends.after(draws[0]), ends.after(draws[1])))
        low = high
    n, start, end = (np.concatenate([np.empty(0, np.int64), *p]) for p in (zip(*parts) if parts else ((), (), ())))
    return n, start, end


def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, first, second in batches:
        found = cut_points(texts, first.to_numpy(), second.to_numpy())
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in found], ["n", "start", "end"])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of every text a middle is chosen between two units drawn by a hash of its key.
    ``output`` names prefix, suffix and middle by marks, with the middle last: form
    ``psm`` has the prefix first, ``spm`` the suffix. About ``percent`` of all texts are
    rearranged, ``suffix_first_percent`` of these as ``spm``. The others stay as they are
    (``plain``, without character counts), and so do empty texts and those that hold a
    mark themselves.

    A null text counts as empty, a null key as empty text; rows with equal keys draw
    equal numbers. Input columns named like the added ones are replaced.
    """
    added = ("n_units", "form", "prefix_chars", "middle_chars", "output")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = F.arrow_udf(_cut, "n long, start long, end long")(whole, first, second)

    has_mark = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | has_mark | (third % 100 >= percent), PLAIN)
            .when(fourth % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))

    def part(low: Column, high: Column) -> Column:
        return F.substring(F.col("whole").cast("binary"), (low + 1).cast("int"), (high - low).cast("int")).cast("string")

    # The input's columns travel as one, so that no name of theirs can clash.
    marked = docs.select(F.struct(*kept).alias("row"), whole.alias("whole"), cut.alias("cut"), form.alias("form"))
    whole = F.col("whole")
    parts = marked.select("row", "whole", "cut", "form", part(F.lit(0), F.col("cut.start")).alias("prefix"),
                          part(F.col("cut.start"), F.col("cut.end")).alias("middle"),
                          part(F.col("cut.end"), F.octet_length(whole)).alias("suffix"))
    form, prefix, middle, suffix = (F.col(c) for c in ("form", "prefix", "middle", "suffix"))
    rearranged = form != PLAIN
    return parts.select(
        "row.*", F.col("cut.n").alias("n_units"), form.alias("form"),
        F.when(rearranged, F.length(prefix).cast("long")).alias("prefix_chars"),
        F.when(rearranged, F.length(middle).cast("long")).alias("middle_chars"),
        F.when(form == PLAIN, whole)
        .when(form == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
