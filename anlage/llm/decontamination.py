"""Benchmark decontamination by templates, which also finds re-worded numbers.

A text becomes a *template*: numbers, names and units turn into typed
placeholders, the other words stay. Windows of ``WINDOW`` template words are
hashed and joined with those of the benchmark. A question that was copied with
other numbers or names has the same template, and its names must then map one
to one to the names of the original: ``Tom`` may become ``Anna``, but
everywhere. Matches that fail this are chance, unless ``RUN`` windows have the
values of the original. Numbers need no such map, as two of them can be equal by
chance.

Templates tell little about short texts and rows of numbers. So runs of
``COPIED`` exact words, or the whole item where it is shorter, are hashed too and
make a match of their own. Items of fewer than ``LITERALS`` words are everyday
language, so only texts that hold nothing else match them.

Documents meet the benchmark in two steps. A bitmap of fixed size, built from
the benchmark's windows, goes to all tasks and drops nearly every window of the
documents at once; what is left is joined by shuffle, so neither side has to be
small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.llm.names import free_names
from anlage.llm.words import WordHasher, extend, mix, shingles, text_slices
from anlage.operators.keys import stage_table

WINDOW = 8
#: Words of a window that must be words, not placeholders.
LITERALS = 4
#: Matching windows in a row that make a match: 13 words; shorter items must match whole.
RUN = 6
#: Exact words in a row that make a match.
COPIED = WINDOW + RUN - 1
BITMAP_BITS = 26
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch "
    "inches gram grams kilogram kilograms pound pounds liter liters litre litres percent dollar dollars euro euros cent cents"
)
NUMBER, NAME, UNIT, COPY, SHORT = (mix(np.array([k], np.uint64))[0] for k in (1001, 1002, 1003, 1004, 1005))
_SIGNS = bytes(c for c in range(128) if not chr(c).isalnum())
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_ENDS = np.zeros(256, np.int32)
_ENDS[list(b".!?:;\n")] = 1


def ascii_signs(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with typographic quotes, dashes and spaces (U+2000 to U+206F,
    U+3000 to U+303F, and the signs of Latin-1) as blanks, so they part words."""
    data = data.copy()
    lead, second = data[:-2], data[1:-1]
    wide = np.flatnonzero(((lead == 0xE2) & ((second == 0x80) | ((second == 0x81) & (data[2:] < 0xB0)))) | ((lead == 0xE3) & (second == 0x80)))
    data[wide[:, None] + np.arange(3)] = 32
    latin = np.flatnonzero((data[:-1] == 0xC2) & ~np.isin(data[1:], [0xAA, 0xB5, 0xBA]))
    data[latin] = data[latin + 1] = 32
    return data


@dataclass(frozen=True)
class Template:
    """Template words, the values behind placeholders (0 for words) and each
    text's first template word; then the same texts' exact words, whether each is
    plain, its place among the template words, and each text's first word."""

    kinds: np.ndarray
    values: np.ndarray
    first: np.ndarray
    words: np.ndarray
    plain: np.ndarray
    place: np.ndarray
    first_word: np.ndarray


def template(data: np.ndarray, bounds: np.ndarray, hasher: WordHasher, units: np.ndarray, inside: bool = False) -> Template:
    """The template of each text.

    A number begins with a digit; a name begins with a capital inside a
    sentence; a unit follows a number. Neighbouring names, and the parts of a
    decimal number, are one value. With ``inside``, texts are read as if they
    stood within a sentence, so their first word can be a name.
    """
    data = ascii_signs(data)
    hashes, at, first = hasher(data, bounds)
    if not len(at):
        return Template(hashes, hashes, first, hashes, at == 0, at, first)
    heads = np.zeros(len(at), bool)
    heads[first[:-1][np.diff(first) > 0]] = True
    ends = np.cumsum(_ENDS[data], dtype=np.int64)
    fresh = heads.copy()
    fresh[1:] |= ends[at[1:]] > ends[at[:-1]]
    if inside:
        fresh &= ~heads
    number = _DIGITS[data[at]]
    name = (data[at] >= 65) & (data[at] <= 90) & ~fresh
    after_number = np.zeros(len(at), bool)
    after_number[1:] = number[:-1] & ~heads[1:]
    unit = after_number & np.isin(hashes, units)
    joined = np.zeros(len(at), bool)
    joined[1:] = ~heads[1:] & ((name[1:] & name[:-1]) | (number[1:] & number[:-1] & np.isin(data[at[1:] - 1], list(b".,"))))
    kinds = np.select([number, name, unit], [NUMBER, NAME, UNIT], hashes)
    values = np.where(number | name | unit, hashes, np.uint64(0))
    exact = (hashes, values == 0, np.cumsum(~joined) - 1, first)
    if joined.any():
        # a value of several words is hashed over all of them
        group = np.flatnonzero(~joined)
        weights = np.arange(len(at), dtype=np.uint64) - np.repeat(group, np.diff(np.append(group, len(at)))).astype(np.uint64)
        values = np.add.reduceat(values * (np.uint64(2) * weights + np.uint64(1)), group)
        kinds, first = kinds[group], np.searchsorted(group, first)
    # the last bit tells names from other values
    values = np.where(kinds == NAME, values | np.uint64(1), values & ~np.uint64(1))
    return Template(kinds, values, first, *exact)


def _windows(texts: Template) -> tuple[np.ndarray, ...]:
    """text, first template word, hash, slots' end, n_windows and needed of all
    template windows with enough plain words."""
    found, at = shingles(texts.kinds, texts.first, WINDOW)
    counts = np.diff(at)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.arange(len(found)) - at[:-1][text] + texts.first[:-1][text]
    plain = np.concatenate([[0], np.cumsum(texts.values == 0)])
    end = np.minimum(begin + WINDOW, texts.first[1:][text])
    keep = plain[end] - plain[begin] >= np.minimum(LITERALS, end - begin)
    kept = np.bincount(text[keep], minlength=len(counts))
    return tuple(x[keep] for x in (text, begin, found, end, kept[text], np.minimum(RUN, counts[text])))


def _copies(texts: Template, size: int, runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same of all runs of ``size`` exact words. A run with few plain words,
    such as counting, needs all others of its item unless it is the whole item."""
    counts = np.diff(texts.first_word)
    text = np.repeat(np.arange(len(counts)), counts)[: len(runs)]
    begin = np.flatnonzero(np.arange(len(runs)) + size <= texts.first_word[1:][text])
    text = text[begin]
    plain = np.concatenate([[0], np.cumsum(texts.plain)])
    n_windows = counts[text] - size + 1
    place = texts.place[begin]
    return text, place, runs[begin] ^ COPY, place, n_windows, np.where(plain[begin + size] - plain[begin] >= LITERALS, 1, n_windows)


def _short_templates(texts: Template, size: int, runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same of all runs of ``size`` template words, each to match a whole short
    item. The first word may be a name, as a quote can begin with it."""
    counts = np.diff(texts.first)
    text = np.repeat(np.arange(len(counts)), counts)[: len(runs)]
    begin = np.arange(len(runs))
    plain = np.concatenate([[0], np.cumsum(texts.values == 0)])
    begin = begin[(begin + size <= texts.first[1:][text]) & (plain[begin + size] - plain[begin + 1] >= LITERALS - 1)]
    one = np.ones(len(begin), np.int64)
    return text[begin], begin, runs[begin] ^ SHORT, begin + size, one, one


def windows(texts: DataFrame, keys: list[str], bitmap: np.ndarray | None = None, sizes: list[int] | None = None, inside: bool = False) -> DataFrame:
    """The windows of each text, and its runs of exact words.

    Returns ``keys``, pos, window, slots (values of the window's words, 0 for
    plain words and in exact runs), size (0; the exact words of a run; or, below 0,
    the template words of a short item), n_windows of this size in the text, and
    needed (how many must match). With ``bitmap`` only the windows that it holds.
    Runs have these ``sizes``; by default ``COPIED``, or all words of a shorter text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SIGNS)
        names = UNITS.encode()
        units = hasher(np.frombuffer(names, np.uint8), np.array([0, len(names)]))[0]
        for batch in batches:
            for row, bounds, data in text_slices(batch["text"]):
                read = template(data, bounds, hasher, units, inside)
                parts = [(0, _windows(read))]
                runs = read.words
                for size in range(1, (COPIED if sizes is None else max(sizes, default=0)) + 1):
                    runs = extend(runs, read.words, size)
                    if sizes is None or size in sizes:
                        parts.append((size, _copies(read, size, runs)))
                runs, whole = read.kinds, sizes is None or inside
                for size in range(1, WINDOW):
                    runs = extend(runs, read.kinds, size)
                    if size > LITERALS and (whole or -size in sizes):
                        parts.append((-size, _short_templates(read, size, runs)))
                padded = np.concatenate([read.values, np.zeros(WINDOW, np.uint64)])
                for size, part in parts:
                    text, begin, found, end, n_windows, needed = part
                    keep = np.ones(len(found), bool)
                    if size < 0 and whole:
                        keep = np.diff(read.first)[text] == -size
                    if 0 < size < LITERALS:
                        keep = np.diff(read.first_word)[text] == size
                    elif size > 0 and sizes is None:
                        keep = np.minimum(np.diff(read.first_word), COPIED)[text] == size
                    if bitmap is not None:
                        spot = found >> np.uint64(64 - BITMAP_BITS)
                        keep &= (bitmap[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1) == 1
                    kept = np.flatnonzero(keep)
                    if 0 < size < COPIED and len(kept):
                        # a whole item counts once a text
                        kept = kept[np.sort(np.unique(mix(found[kept]) + text[kept].astype(np.uint64), return_index=True)[1])]
                    if not len(kept):
                        continue
                    spots = begin[kept][:, None] + np.arange(WINDOW)
                    slots = np.where(spots < end[kept][:, None], padded[spots], np.uint64(0))
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(batch[k].take(pa.array(text[kept] + row)) for k in keys),
                            pa.array((begin - read.first[:-1][text])[kept], pa.int64()),
                            pa.array(found[kept].view(np.int64)),
                            pa.ListArray.from_arrays(
                                pa.array(np.arange(len(kept) + 1) * WINDOW, pa.int32()), pa.array(slots.view(np.int64).ravel())
                            ),
                            pa.array(np.full(len(kept), size), pa.int64()),
                            pa.array(n_windows[kept], pa.int64()),
                            pa.array(needed[kept], pa.int64()),
                        ],
                        [*keys, "pos", "window", "slots", "size", "n_windows", "needed"],
                    )

    fields = ", ".join(f"{k} long" for k in keys)
    return texts.select(*(F.col(k).cast("long").alias(k) for k in keys), "text").mapInArrow(
        run, f"{fields}, pos long, window long, slots array<long>, size long, n_windows long, needed long"
    )


def window_bitmap(items: DataFrame) -> np.ndarray:
    """One bit per window hash prefix: at most 2 ** BITMAP_BITS bits (8 MB) reach
    the driver, however many windows there are."""
    spot = F.shiftrightunsigned("window", 64 - BITMAP_BITS)
    words = items.groupBy(F.shiftright(spot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits"))
    rows = words.toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns one
    row per pair: doc_id, text_key (xxhash64 of the text), item_id, pos (the
    template word of the document where the longest match begins), n_matched
    (its windows), coverage (their share of the item's windows) and n_changed
    (values of the item that became others: 0 for a verbatim copy).

    Null, empty and blank texts match nothing. ``COPIED`` exact words in a row, or
    a whole shorter item, match anywhere in a text, also with other values if the
    item has over ``LITERALS`` words. Items of fewer than ``LITERALS`` words match only
    texts that hold nothing else. Items with equal texts are
    reported as the one with the least id. Repeated documents give equal rows
    once. Rows with a null item_id are ignored.
    """
    items = benchmark.where("item_id is not null and text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    # a quote, a bracket or a word before the item can put its first word inside a sentence
    within = windows(items, ["item_id"], sizes=[], inside=True).withColumn("inside", F.lit(True))
    items = stage_table(windows(items, ["item_id"]).withColumn("inside", F.lit(False)).unionByName(within), "benchmark-windows")
    sizes = [r["size"] for r in items.where("size <> 0").select("size").distinct().collect()]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hits = stage_table(windows(keyed, ["doc_id", "text_key"], window_bitmap(items), sizes).drop("size", "n_windows", "needed").distinct(), "window-hits")
    theirs = items.select("item_id", "inside", "size", "window", F.col("pos").alias("item_pos"), F.col("slots").alias("item_slots"), "n_windows", "needed")
    pairs = hits.join(theirs, "window").withColumn("shift", F.col("pos") - F.col("item_pos"))
    run = ["doc_id", "text_key", "item_id", "inside", "size", "shift"]
    matched = pairs.groupBy(run).agg(
        F.count("pos").alias("n_matched"),
        F.min("pos").alias("pos"),
        F.max("n_windows").alias("n_windows"),
        F.min("needed").alias("needed"),
        F.count_if(F.col("slots") == F.col("item_slots")).alias("n_same"),
    )
    # every name of the item must stand for one name of the document, and the other way round
    slots = pairs.select(*run, F.explode(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b"))).alias("s"))
    slots = slots.select(*run, "s.a", "s.b").where("a <> 0 or b <> 0").distinct()
    one_way = slots.groupBy(*run, "a").agg((F.count("b") * F.expr("a & 1")).alias("n"), F.max(F.expr("cast(a <> b as int)")).alias("changed"))
    other_way = slots.groupBy(*run, "b").agg((F.count("a") * F.expr("b & 1")).alias("n"), F.lit(0).alias("changed"))
    slots = one_way.drop("a").unionByName(other_way.drop("b")).groupBy(run).agg(F.max("n").alias("most"), F.sum("changed").alias("n_changed"))
    found = matched.join(slots, [matched[c].eqNullSafe(slots[c]) for c in run], "left").select(
        *(matched[c] for c in run), "n_matched", "pos", "n_windows", "needed", "n_same", F.coalesce("most", F.lit(1)).alias("most"), F.coalesce("n_changed", F.lit(0)).alias("n_changed")
    )
    found = found.where((F.col("n_matched") >= F.col("needed")) & ((F.col("most") <= 1) | (F.col("n_same") >= RUN)))
    best = F.max_by(F.struct("pos", "n_matched", (F.col("n_matched") / F.col("n_windows")).alias("coverage"), "n_changed"), F.struct("n_matched", -F.col("n_changed"), -F.col("pos")))
    return found.groupBy("doc_id", "text_key", "item_id").agg(best.alias("m")).select("doc_id", "text_key", "item_id", "m.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with the columns of ``docs``."""
    id_, key = free_names(docs, "id", "key")
    found = contaminated(docs.select("doc_id", "text"), benchmark).select(F.col("doc_id").alias(id_), F.col("text_key").alias(key)).distinct()
    at = docs["doc_id"].eqNullSafe(found[id_]) & (F.xxhash64(docs["text"]) == found[key])
    return docs.join(found, at, "left_anti")
