"""Toxic passages and a toxicity score for each text.

* Every word has a log-odds weight: how much likelier it is in texts labelled
  toxic than in others, with a Dirichlet prior taken from both together and
  shrunk by its uncertainty, so that rare words need evidence.
* A passage is a maximal scoring segment of a text's word weights.  One scan
  whose time is linear in the number of words finds all of them.
* Under extreme-value statistics the number of chance segments that score S or
  more in m words is Poisson with mean K * m * exp(-lambda * S).  The segments
  of a text count together by Karlin and Altschul's sum statistic, and a
  logistic curve fitted on labelled texts turns that evidence into a
  probability.

Words count by hash bucket, so a fitted model has the same size for any corpus.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import WordTable

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
SAMPLE_ROWS = 20_000
PRIOR_SHARE = 0.1
CERTAINTY = 3.0
DRIFT = 0.05
RESULT = "struct<score:double,passages:array<struct<start:int,end:int,evidence:double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights by bucket and the calibration of segment scores."""

    weights: np.ndarray
    decay: float
    chance: float
    intercept: float
    slope: float


@lru_cache(maxsize=1)
def _bucket_table() -> WordTable:
    return WordTable(lambda word: zlib.crc32(word.encode()) % BUCKETS)


def _word_buckets(text: str) -> np.ndarray:
    return np.fromiter(map(_bucket_table().__getitem__, WORD.findall(text.lower())), dtype=np.int32)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, score), end exclusive.

    Ruzzo and Tompa's scan over the positive scores; what lies between two of
    them enters through the running total.
    """
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    segments: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, earlier lower one
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, before, after = i, i + 1, total[i], total[i + 1]
        while True:
            j = len(segments) - 1
            while j >= 0 and segments[j][2] >= before:
                j = segments[j][4]
            if j < 0 or segments[j][3] >= after:
                segments.append((first, end, before, after, j))
                break
            first, before = segments[j][0], segments[j][2]
            del segments[j:]
    return [(first, end, float(after - before)) for first, end, before, after, _ in segments]


def _combined_evidence(model: ToxicityModel, scores: list[float], words: int) -> float:
    """-log of the chance that a clean text has segments as strong as its best r together, for the best r."""
    if not scores:
        return 0.0
    single = model.decay * np.sort(np.array(scores))[::-1] - math.log(model.chance * words)
    together = np.cumsum(single)
    log_factorial = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, len(scores) + 1)))))
    r = np.arange(1, len(scores) + 1)
    found = together - (r - 1) * np.log(np.maximum(together, 1.0)) + log_factorial[1:] + log_factorial[:-1]
    return float(max(0.0, np.where(together > 0, np.minimum(found, together), 0.0).max()))


def _probability(model: ToxicityModel, evidence: float) -> float:
    return 1 / (1 + math.exp(-(model.intercept + model.slope * math.log1p(evidence))))


def _scored(model: ToxicityModel, text: str) -> dict:
    buckets = _word_buckets(text)
    segments = maximal_segments(model.weights[buckets])
    score = _probability(model, _combined_evidence(model, [s for *_, s in segments], len(buckets)))
    expected = math.log(max(1.0, model.chance * len(buckets)))
    strong = [(i, j, model.decay * s - expected) for i, j, s in segments if model.decay * s - expected > CERTAINTY]
    spans = [match.span() for match in WORD.finditer(text.lower())] if strong else []
    return {
        "score": score,
        "passages": [{"start": spans[i][0], "end": spans[j - 1][1], "evidence": e} for i, j, e in strong],
    }


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """STRUCT of ``score`` (0 to 1) and the significant ``passages`` of each text.

    Passages carry code-point offsets in the lower-cased text, end exclusive,
    and their evidence.  NULL and empty texts have no passage and the score of
    a text without evidence.
    """
    kind = pa.struct(
        [
            ("score", pa.float64()),
            ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))),
        ]
    )

    @F.arrow_udf(RESULT)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_scored(model, text.as_py() or "") for text in texts], kind)

    return of(text)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a word of the bucket."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            counts[toxic, np.unique(_word_buckets(text.as_py()))] += 1
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "clean", "toxic"]
    )


def _word_weights(clean: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by bucket, and lambda: the rate at which chance scores thin out."""
    both = clean + toxic
    prior = PRIOR_SHARE * both + 1e-3
    rate = [(n + prior) / (n + prior).sum() for n in (clean, toxic)]
    log_odds = np.log(rate[1] / (1 - rate[1])) - np.log(rate[0] / (1 - rate[0]))
    doubt = CERTAINTY * np.sqrt(1 / (clean + prior) + 1 / (toxic + prior))
    weights = np.sign(log_odds) * np.maximum(np.abs(log_odds) - doubt, 0) - DRIFT
    if not (weights > 0).any():
        return weights.astype(np.float32), 1.0
    low, high = 0.0, 50.0 / weights.max()
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (rate[0] * np.exp(middle * weights)).sum() < 1 else (low, middle)
    return weights.astype(np.float32), max(low, 1e-3)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a small penalty."""
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * at
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(at[0]), float(max(0.0, at[1]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Learn from ``docs`` whose id is labelled 0 or 1 in ``labels``.

    At most ``sample_rows`` labels are used, chosen by a hash of the id; copies
    of one text count once.  A quarter of the texts only calibrates.  Without
    a toxic or without a clean text every score is near 0.
    """
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen), "id").dropDuplicates(["text"]).drop("id").checkpoint()
    calibrates = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    counted = (
        sample.where(~calibrates)
        .mapInArrow(_count_words, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toPandas()
    )
    clean, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    clean[counted["bucket"]], toxic[counted["bucket"]] = counted["clean"], counted["toxic"]
    if not clean.any() or not toxic.any():
        return ToxicityModel(np.full(BUCKETS, -DRIFT, dtype=np.float32), 1.0, 1.0, -10.0, 0.0)
    weights, decay = _word_weights(clean, toxic)
    held = sample.where(calibrates)
    rough = ToxicityModel(weights, decay, 1.0, 0.0, 1.0)
    strongest = _measured(held, rough, _strongest_segment)
    chance = _fit_chance(strongest["measure"][strongest["toxic"] == 0].to_numpy())
    model = ToxicityModel(weights, decay, chance, 0.0, 1.0)
    evidence = _measured(held, model, _evidence)
    intercept, slope = _fit_curve(evidence["measure"].to_numpy(), evidence["toxic"].to_numpy())
    return ToxicityModel(weights, decay, chance, intercept, slope)


def _fit_chance(strongest: np.ndarray) -> float:
    """K by maximum likelihood: exp(-(lambda * S - log m)) is exponential with rate K in clean texts."""
    return float(np.clip(len(strongest) / max(np.exp(-strongest).sum(), 1e-9), 1e-6, 1.0)) if len(strongest) else 1.0


def _strongest_segment(model: ToxicityModel, text: str) -> float:
    buckets = _word_buckets(text)
    best = max((s for *_, s in maximal_segments(model.weights[buckets])), default=0.0)
    return model.decay * best - math.log(max(1, len(buckets)))


def _evidence(model: ToxicityModel, text: str) -> float:
    buckets = _word_buckets(text)
    return _combined_evidence(model, [s for *_, s in maximal_segments(model.weights[buckets])], len(buckets))


def _measured(sample: DataFrame, model: ToxicityModel, measure):
    """(toxic, measure) of each text of the bounded sample, on the driver."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([measure(model, text.as_py()) for text in texts], pa.float64())

    return sample.select("toxic", of("text").alias("measure")).toPandas()
