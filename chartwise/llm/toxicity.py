"""Toxic passages and a calibrated toxicity score for documents."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.common import id_and_text, per_text, plain_words, saved

#: Labelled documents that the model learns from, at most; taken in hash order of their ids.
TRAINING_DOCUMENTS = 30_000
#: The Dirichlet prior counts as much as this part of all words, dealt out by their overall frequencies.
PRIOR = 0.05
#: A form has a weight if its log-odds lie so many standard deviations above zero.
SIGNIFICANT = 3.0
#: And if toxic documents hold it e^1.5 times as often, as many slight preferences would add up in long clean texts.
LEAST_WEIGHT = 1.5
#: A form must follow different words in different documents: at least this part of what independent documents would
#: give. So a text's many copies, or a passage that many texts share, count as one.
CONTEXTS = 0.5
#: Forms seen in fewer toxic documents can't be significant.
LEAST_TOXIC = 4
#: Words count whole and by their beginnings of so many bytes, so that inflected forms of a stem are learnt together.
BEGINNINGS = range(4, 11)
#: Every other word lowers a passage's score by this much, so that a passage ends where toxic words become rare.
NEUTRAL = -0.05
PREDICTED_FROM = 0.7
#: A passage is significant if a clean text of the same length has one as high with at most this probability.
CHANCE = 0.05

_EULER = 0.5772156649
_COUNTED_FORMS = 400_000
_CONTEXT_BITS = 63


def maximal_segments(scores: list[tuple[int, float]], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, in linear time: (first, last, score), in order.

    ``scores`` lists the positions with their own score; each position between them scores ``neutral`` (below zero).
    Disjoint candidates wait in a list with the running totals before and after them. A new positive position joins the
    nearest earlier candidate that begins lower and, if that one ends lower too, all candidates since.
    """
    waiting: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, candidate that begins lower
    total, after = 0.0, 0
    for position, score in scores:
        total += neutral * (position - after)
        after = position + 1
        before, total = total, total + score
        if score <= 0:
            continue
        first, last, low, high = position, position, before, total
        at = len(waiting) - 1
        while True:
            while at >= 0 and waiting[at][2] >= low:
                at = waiting[at][4]
            if at < 0 or waiting[at][3] >= high:
                waiting.append((first, last, low, high, at))
                break
            first, low, following = waiting[at][0], waiting[at][2], waiting[at][4]
            del waiting[at:]
            at = following
    return [(first, last, high - low) for first, last, low, high, _ in waiting]


def forms(word: bytes) -> list[bytes]:
    """The whole word, marked by a space, and its beginnings."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def form_weights(counts: pd.DataFrame) -> dict[bytes, float]:
    """Log-odds of the forms that toxic documents hold significantly more often.

    ``counts`` has ``form``, ``toxic``, ``clean`` and ``contexts``; the empty form carries the totals.
    """
    totals = counts[counts["form"].map(len) == 0]
    if totals.empty or not totals[["toxic", "clean"]].to_numpy().all():
        return {}
    all_toxic, all_clean = totals[["toxic", "clean"]].to_numpy(float)[0]
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    prior = PRIOR * (toxic + clean)
    weight = np.log((toxic + prior) / (all_toxic + PRIOR * (all_toxic + all_clean))) - np.log((clean + prior) / (all_clean + PRIOR * (all_toxic + all_clean)))
    deviation = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    varied = np.bitwise_count(counts["contexts"].to_numpy(np.int64)) >= CONTEXTS * _CONTEXT_BITS * (1 - np.exp(-toxic / _CONTEXT_BITS))
    chosen = varied & (weight / deviation > SIGNIFICANT) & (weight > LEAST_WEIGHT)
    return {bytes(f): float(x) for f, x in zip(counts["form"][chosen], weight[chosen]) if f}


def class_counts(training: DataFrame) -> DataFrame:
    """``form``, ``toxic``, ``clean``: how many different words of the training documents (``text``, ``toxic``) have a form.

    A word counts once for each document. ``contexts`` has a bit for each hashed word before the form in a toxic document.
    The empty form carries the totals.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        contexts: dict[bytes, int] = {}

        def summed() -> pd.DataFrame:
            found = list(seen[0].keys() | seen[1].keys())
            return pd.DataFrame({"form": found, "toxic": [seen[1][f] for f in found], "clean": [seen[0][f] for f in found],
                                 "contexts": [contexts.get(f, 0) for f in found]})

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = plain_words(text)
                before = dict(zip(reversed(words), reversed([b"", *words[:-1]])))  # at a word's first place
                words = set(words)
                for word in words if toxic else ():
                    bit = 1 << zlib.crc32(before[word]) % _CONTEXT_BITS
                    for form in forms(word):
                        contexts[form] = contexts.get(form, 0) | bit
                seen[int(toxic)].update(form for word in words for form in forms(word))
                seen[int(toxic)][b""] += len(words)
                if len(seen[0]) + len(seen[1]) > _COUNTED_FORMS:
                    yield summed()
                    seen, contexts = (Counter(), Counter()), {}
        if seen[0] or seen[1]:
            yield summed()

    counts = training.select("text", "toxic").mapInPandas(count, "form binary, toxic long, clean long, contexts long")
    return counts.groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts"))


def toxic_segments(docs: DataFrame, weights: dict[bytes, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``segments`` (first word, last word, score) of every row of ``docs``."""
    known = docs.sparkSession.sparkContext.broadcast(weights)

    def prepare():
        weights = known.value
        begins = {form[:BEGINNINGS[0]] for form in weights}

        def weight(word: bytes) -> float:
            return max(weights.get(form, 0.0) for form in forms(word))

        def segments(text: str) -> tuple[int, list[dict]]:
            words = plain_words(text)
            own = [(i, weight(word)) for i, word in enumerate(words) if word[:BEGINNINGS[0]] in begins or word + b" " in weights]
            return len(words), [{"first": a, "last": b, "score": s} for a, b, s in maximal_segments(own, NEUTRAL)]

        return segments

    made = per_text(prepare, "n_words long, segments array<struct<first long, last long, score double>>")
    return id_and_text(docs).select("doc_id", made("text").alias("made")).select("doc_id", "made.*")


def logistic(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and intercept fitted by Newton steps to (evidence, label, count), with a slight pull to a slope of zero."""
    if not counts:
        return 1.0, -2.0
    x, y, n = (np.array(c, float) for c in zip(*counts))
    design, at = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ design, -30, 30)))
        slope = design @ (n * (y - p)) - 1e-2 * at
        step = np.linalg.solve((design * (n * p * (1 - p))) @ design.T + 1e-2 * np.eye(2), slope)
        at += np.clip(step, -2, 2)
    return max(float(at[0]), 1e-3), float(at[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from=None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.7) and the significant ``segments`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; ``learn_from`` is a condition on them that picks the rows to learn from. The
    log-odds come from at most ``TRAINING_DOCUMENTS`` labelled documents. A passage counts by how far it exceeds
    the best passage that a clean text of its length reaches by chance (a Gumbel law fitted to clean documents with a passage); the sum
    over a document's passages becomes a probability by a logistic curve. Null and empty texts get the score of texts
    without toxic words. Rows whose label is null teach nothing; of several labels for a document the highest counts.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS), "toxicity-labels")
    training = id_and_text(docs).join(F.broadcast(known), "doc_id")
    weights = form_weights(class_counts(training).where(F.col("toxic") >= LEAST_TOXIC).toPandas())
    found = saved(toxic_segments(docs, weights), "toxic-segments")

    # A passage's score is a log-odds sum, so the Gumbel law's scale is 1; its location is ln(K n) for n words.
    length = F.log(F.greatest("n_words", F.lit(1)))
    highest = F.coalesce(F.array_max(F.transform("segments", lambda s: s["score"])), F.lit(0.0))
    labelled = found.join(F.broadcast(known), "doc_id")
    mean = labelled.where("toxic = 0 and size(segments) > 0").agg(F.avg(highest - length)).first()[0]
    ln_k = (mean if mean is not None else 0.0) - _EULER
    evidence = F.aggregate("segments", F.lit(0.0), lambda total, s: total + F.greatest(s["score"] - length - F.lit(ln_k), F.lit(0.0)))
    evidence = F.log1p(evidence)
    bins = labelled.groupBy(F.round(evidence, 1).alias("evidence"), "toxic").count().collect()
    slope, intercept = logistic([(row["evidence"], row["toxic"], row["count"]) for row in bins])
    score = 1 / (1 + F.exp(-(evidence * slope + intercept)))
    least = length + F.lit(float(ln_k - np.log(-np.log(1 - CHANCE))))
    significant = F.filter("segments", lambda s: s["score"] >= least)
    return found.select("doc_id", score.alias("score"), (score >= PREDICTED_FROM).cast("int").alias("predicted"), significant.alias("segments"))
