"""Toxicity from a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts to
Latin ones, digits and signs that stand for letters to those letters, all other
signs to spaces. A pattern matches where a word begins with it, so one pattern
covers a word's inflections. A text's score is the summed weight of its matches
over the logarithm of its length in words, calibrated to a chance.

The lexicon is learned from labelled texts: word beginnings that are far more
frequent in toxic texts. Longer words that begin with a pattern but occur in
harmless texts only become exceptions, as do phrases that the caller names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import ahocorasick
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.llm.labelled import calibrate, known_share, training_sample

SAMPLE_DOCS = 4000
SHORTEST, LONGEST = 4, 10
#: Least log-ratio of a pattern's rates in toxic and harmless texts, least number
#: of occurrences, and least share of them after different words. Copies of one
#: text repeat a word after the same word again and again; insults don't.
LEAST_WEIGHT, LEAST_COUNT, LEAST_VARIETY = 3.0, 7, 0.3

#: Letters that look alike, and digits and signs used for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɑ": "a", "ɡ": "g", "ⅼ": "l",
}
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_FOLD = str.maketrans(
    {chr(c): " " for c in range(128) if not chr(c).isalnum()}
    | {chr(0xFF21 + k): chr(97 + k) for k in range(26)}
    | {chr(0xFF41 + k): chr(97 + k) for k in range(26)}
    | LOOKALIKES
    | SUBSTITUTES
    | {"​": None, "‌": None, "‍": None, "­": None, "﻿": None}
)


def fold(text: str) -> str:
    """The text's words in folded form, with one space before each and at the end."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Patterns with their weights, exceptions, and the calibration of a sum."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -3.0

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            automaton.add_word(fold(word)[:-1], (len(fold(word)) - 1, weight))
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase)[:-1], (len(fold(phrase)) - 1, None))
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def spans(self, folded: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, float]]:
        """(begin, end, weight) of the matches in a folded text, without those
        that lie inside an exception."""
        if not len(automaton):
            return []
        found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in automaton.iter(folded)]
        spared = [f for f in found if f[2] is None]
        return [f for f in found if f[2] is not None and not any(a <= f[0] and f[1] <= b for a, b, _ in spared)]

    def density(self, text: str, automaton: ahocorasick.Automaton) -> float:
        folded = fold(text)
        total = sum(weight for _, _, weight in self.spans(folded, automaton))
        return total / math.log(math.e + folded.count(" ")) if total else 0.0


def _beginnings(texts: Iterable[str], toxic: bool) -> Iterator[tuple[str, int]]:
    """Each beginning of each word with a hash of the word before it (0 in
    harmless texts, where it isn't needed)."""
    for text in texts:
        words = fold(text).split()
        for before, word in set(zip(["", *words], words)):
            mark = xxhash.xxh32_intdigest(before) if toxic else 0
            for size in range(SHORTEST, min(len(word), LONGEST) + 1):
                yield word[:size], mark


def _patterns(found: dict[str, float], counts: dict[str, int]) -> dict[str, float]:
    """The shortest telling beginnings, each drawn out as far as nearly all of
    its occurrences agree ("path" becomes "pathetic")."""
    longer: dict[str, list[str]] = {}
    for word in found:
        longer.setdefault(word[:-1], []).append(word)
    weights = {}
    for word in found:
        if not any(word[:k] in found for k in range(SHORTEST, len(word))):
            while best := max((w for w in longer.get(word, ()) if counts[w] >= 0.9 * counts[word]), key=counts.get, default=""):
                word = best
            weights[word] = found[word]
    return weights


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE_DOCS, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from at most ``most`` labelled documents of each class."""
    sample = training_sample(docs, labels, label, most)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for y in (0, 1):
                counts = Counter(_beginnings(frame["text"][frame["y"] == y].dropna(), y == 1))
                if counts:
                    keys = list(counts)
                    yield pd.DataFrame({"word": [k[0] for k in keys], "before": [k[1] for k in keys], "n": list(counts.values()), "y": y})

    sizes = {row["y"]: row["count"] for row in sample.groupBy("y").count().collect()}
    lexicon = Lexicon({}, tuple(exceptions))
    if len(sizes) == 2:
        pairs = sample.mapInPandas(count, "word string, before long, n long, y int").groupBy("word", "before", "y").agg(F.sum("n").alias("n"))
        counts = pairs.groupBy("word").agg(
            F.sum(F.expr("if(y = 1, n, 0)")).alias("bad"),
            F.sum(F.expr("if(y = 0, n, 0)")).alias("good"),
            F.sum("y").alias("contexts"),
        )
        weight = F.log((F.col("bad") + 0.5) / sizes[1]) - F.log((F.col("good") + 0.5) / sizes[0])
        telling = (F.col("bad") >= LEAST_COUNT) & (weight >= LEAST_WEIGHT) & (F.col("contexts") >= LEAST_VARIETY * F.col("bad"))
        # one counting pass: telling beginnings, and the harmless words that may be their exceptions
        kept = counts.withColumn("weight", weight).where(telling | ((F.col("bad") == 0) & (F.col("good") >= LEAST_COUNT)))
        rows = kept.select("word", "weight", "bad").collect()
        found = {r["word"]: r["weight"] for r in rows if r["bad"]}
        weights = _patterns(found, {r["word"]: r["bad"] for r in rows})
        harmless = {r["word"] for r in rows if not r["bad"] and any(r["word"][:k] in weights for k in range(SHORTEST, len(r["word"])))}
        lexicon = Lexicon(weights, tuple(exceptions) + tuple(sorted(harmless)))
    rows = sample.select("y", densities(lexicon)("text").alias("density")).toPandas().sort_values(["y", "density"])
    slope, offset = calibrate(rows["density"].to_numpy(), rows["y"].to_numpy())
    rate = known_share(labels, label)
    if len(sizes) == 2:
        share = rows["y"].mean()
        offset += math.log((rate + 1e-3) / (1.001 - rate)) - math.log(share / (1 - share))
    return replace(lexicon, slope=slope, offset=offset)


def densities(lexicon: Lexicon):
    """A column function: text to the length-normalised weight of its matches."""

    @F.arrow_udf("double")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.matcher()
        for column in texts:
            yield pa.array([lexicon.density(t.as_py() or "", automaton) for t in column], pa.float64())

    return run


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the column ``toxicity`` (0 to 1, higher is more toxic).

    Null, empty and blank texts have no matches and get the lowest score. A
    column of that name in ``docs`` is replaced.
    """
    value = lexicon.slope * densities(lexicon)("text") + F.lit(lexicon.offset)
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-value)))
