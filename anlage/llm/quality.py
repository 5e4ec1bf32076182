"""Document quality from the lines of a text, by a linear-chain conditional
random field.

Every line is good or bad. Its evidence is what it and its neighbours look like
(``line_features``), and neighbouring lines prefer the same label. The
forward-backward pass gives each line's chance to be good; their mean, weighted
by line length and calibrated, is the document's score. Only whole documents
are labelled, so training begins with the document's label on every line, then
lets the model itself say which lines of a bad document are the bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.llm.labelled import calibrate, known_share, logistic, training_sample
from anlage.llm.words import WordHasher, text_slices

FEATURES = 9
SAMPLE_DOCS = 2500
_UPPER, _LOWER, _DIGIT, _SIGN = (np.zeros(256, np.uint8) for _ in range(4))
_UPPER[65:91] = _LOWER[97:123] = _LOWER[128:] = _DIGIT[48:58] = 1
_SIGN[33:48] = _SIGN[58:65] = _SIGN[91:97] = _SIGN[123:127] = 1


def line_features(data: np.ndarray, bounds: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all non-blank lines, and each text's first line."""
    hashes, at, _ = hasher(data, bounds)
    begins = np.union1d(bounds[:-1], np.flatnonzero(data == 10) + 1)
    begins = begins[begins < len(data)]
    if not len(at):
        return np.zeros((0, FEATURES)), np.zeros(0), np.zeros(len(bounds), np.int64)
    words = np.diff(np.searchsorted(at, np.append(begins, len(data))))
    sizes = np.diff(np.append(begins, len(data)))

    def per_line(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, begins, dtype=np.int64)

    same = np.zeros(len(data), np.uint8)
    same[at[1:][hashes[1:] == hashes[:-1]]] = 1
    sign = _SIGN[data]
    pair = sign.copy()
    pair[1:] &= sign[:-1]
    pair[:1] = 0
    upper, lower = per_line(_UPPER[data]), per_line(_LOWER[data])
    n = np.maximum(words, 1)
    features = np.stack(
        [
            np.ones(len(begins)),
            np.log1p(words) / 5,
            np.minimum(sizes / n, 40) / 10,
            upper / np.maximum(upper + lower, 1),
            np.minimum(per_line(sign) / n, 3),
            np.minimum(per_line(pair) / n, 3),
            per_line(_DIGIT[data]) / sizes,
            np.minimum(per_line((data == ord("|")).view(np.uint8)) / n, 1),
            per_line(same) / n,
        ],
        1,
    )
    full = words > 0
    return features[full], sizes[full].astype(float), np.searchsorted(begins[full], bounds)


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its
    text; zeros at either end."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1][np.diff(first) > 0]] = 0
    after[first[1:][np.diff(first) > 0] - 1] = 0
    return np.concatenate([features, before, after], 1)


def forward_backward(evidence: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance to be good, and the expected counts of label moves.

    ``evidence`` is the log-odds of good from the line alone, ``moves`` the 2x2
    log-weights of a label after another. All texts advance together, longest
    first, one line a step.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first[:-1][order], counts[order]
    local = np.stack([1 - logistic(evidence), logistic(evidence)], 1)
    step = np.exp(moves)
    ahead, behind = local.copy(), np.ones_like(local)
    most = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(most), "left")  # texts with more than t lines
    for t in range(1, most):
        at = starts[: active[t]] + t
        now = (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(most - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        now = (behind[at + 1] * local[at + 1]) @ step.T
        behind[at] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    chance = both[:, 1] / np.maximum(both.sum(1), 1e-300)
    follows = np.ones(len(evidence), bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(follows)
    joint = ahead[at - 1][:, :, None] * step * (local[at] * behind[at])[:, None, :]
    return chance, (joint / np.maximum(joint.sum((1, 2), keepdims=True), 1e-300)).sum(0)


@dataclass(frozen=True)
class LineField:
    """A trained field with its calibration; ``prior`` scores texts without lines."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float
    prior: float

    def means(self, features: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The length-weighted mean chance of each text's lines; NaN without lines."""
        chance, _ = forward_backward(with_neighbours(features, first) @ self.weights, self.moves, first)
        total = np.concatenate([[[0, 0]], np.cumsum(np.stack([chance * sizes, sizes], 1), 0)])
        share = total[first[1:]] - total[first[:-1]]
        return np.divide(share[:, 0], share[:, 1], out=np.full(len(share), np.nan), where=share[:, 1] > 0)

    def scores(self, means: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(means), self.prior, logistic(self.slope * means + self.offset))


def fit(features: np.ndarray, sizes: np.ndarray, first: np.ndarray, y: np.ndarray, steps: int = 150) -> LineField:
    """Train on texts with labels ``y`` by gradient steps on the field's likelihood."""
    x, counts = with_neighbours(features, first), np.diff(first)
    doc_y = np.repeat(y, counts)
    importance = np.repeat(np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) / np.maximum(counts, 1), counts)
    target = doc_y.astype(float)
    weights, moves = np.zeros(x.shape[1]), np.zeros((2, 2))
    follows = np.ones(len(x), bool)
    follows[first[:-1][counts > 0]] = False
    at = np.flatnonzero(follows)
    for turn in range(2):
        speed, pace = np.zeros_like(weights), np.zeros_like(weights)
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[at - 1].astype(int), target[at].astype(int)), 1)
        for k in range(1, steps + 1):
            chance, expected = forward_backward(x @ weights, moves, first)
            slope = x.T @ ((chance - target) * importance) + 1e-5 * weights
            speed, pace = 0.9 * speed + 0.1 * slope, 0.99 * pace + 0.01 * slope**2
            weights = weights - 0.2 * (speed / (1 - 0.9**k)) / (np.sqrt(pace / (1 - 0.99**k)) + 1e-8)
            moves = np.clip(moves - 0.5 * (expected - seen) / max(len(at), 1), -2, 2)
        if not turn:
            target = np.where((doc_y == 0) & (chance > 0.5), 1.0, target)
            lines_bad = np.add.reduceat(np.append(1 - target, 0), first[:-1]) * (counts > 0)
            target = np.where(np.repeat((y == 0) & (lines_bad == 0), counts), 0.0, target)
    field = LineField(weights, moves, 0.0, 0.0, 0.0)
    means, some = field.means(features, sizes, first), counts > 0
    return LineField(weights, moves, *calibrate(means[some], y[some]), 0.0)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE_DOCS) -> LineField:
    """Fit a field on at most ``most`` labelled documents of each class; the
    driver gets the features of their lines, not the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, bounds, data in text_slices(batch["text"]):
                features, sizes, first = line_features(data, bounds, hasher)
                table = np.column_stack([features, sizes]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(first) - 1),
                        batch["y"].slice(row, len(first) - 1),
                        pa.array([table[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                    ],
                    ["doc_id", "y", "lines"],
                )

    sample = training_sample(docs, labels, label, most)
    rows = sample.mapInArrow(run, "doc_id long, y int, lines binary").toPandas()
    rows = rows.sort_values(["doc_id", "lines"], ignore_index=True)
    known = known_share(labels, label)
    prior = 0.5 if known is None else float(known)
    if not len(rows) or rows["y"].nunique() < 2:
        return LineField(np.zeros(3 * FEATURES), np.zeros((2, 2)), 0.0, float(np.log((prior + 1e-3) / (1.001 - prior))), prior)
    lines = [np.frombuffer(x, np.float32).reshape(-1, FEATURES + 1) for x in rows["lines"]]
    first = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    table = np.concatenate(lines).astype(float)
    field = fit(table[:, :-1], table[:, -1], first, rows["y"].to_numpy())
    shift = np.log((prior + 1e-3) / (1.001 - prior)) - np.log(rows["y"].mean() / (1 - rows["y"].mean()))
    return LineField(field.weights, field.moves, field.slope, field.offset + shift, prior)


def score(docs: DataFrame, field: LineField, column: str = "quality_score") -> DataFrame:
    """``docs`` with ``column`` (0 to 1, higher is better).

    Null, empty and blank texts get the share of good documents among the
    labels. A column of that name in ``docs`` is replaced.
    """

    @F.arrow_udf("double")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for column in texts:
            parts = [np.zeros(0)]
            for _, bounds, data in text_slices(column):
                parts.append(field.scores(field.means(*line_features(data, bounds, hasher))))
            yield pa.array(np.concatenate(parts), pa.float64())

    return docs.withColumn(column, run("text"))
