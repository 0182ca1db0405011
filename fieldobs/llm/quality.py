"""Quality rules: noisy rules vote on each document, and expectation-maximisation weighs their votes."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldobs.session import ship_package

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks")
_UPPER, _LOWER, _MARKS = string.ascii_uppercase.encode(), string.ascii_lowercase.encode(), string.punctuation.encode()


def _repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of :data:`WINDOW_WORDS` words found more than once."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(WINDOW_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (ids[i : i + n] ^ (ids[i : i + n] >> np.uint64(31)))
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW_WORDS : WINDOW_WORDS + n] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


def text_signals(text: str | None) -> tuple[int, ...]:
    """The values of :data:`SIGNALS` for one text; all 0 for None."""
    if not text:
        return (0,) * len(SIGNALS)
    raw = text.encode("utf-8", "surrogatepass")
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    upper = without(_UPPER)
    return (
        len(words), len(text) - without(SPACE), without(SYMBOLS), len(lines) - len(set(lines)), _repeated_words(words),
        len(lines), upper, upper + without(_LOWER), without(_MARKS),
    )


def with_signals(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` and a struct column ``name`` of :data:`SIGNALS`, computed over each whole ``text``."""
    ship_package(documents.sparkSession)
    fields = pa.struct([(s, pa.int64()) for s in SIGNALS])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_signals(x.as_py()) for x in batch.column("text")], np.int64).reshape(-1, len(SIGNALS))
            column = pa.StructArray.from_arrays([pa.array(v) for v in values.T], fields=list(fields))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    struct = T.StructType([T.StructField(s, T.LongType()) for s in SIGNALS])
    return documents.mapInArrow(add, T.StructType([*documents.schema.fields, T.StructField(name, struct)]))


def base_failed(s: Column) -> Column:
    """Whether a text is too short or too repetitive to need a vote."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


def rule_votes(s: Column) -> dict[str, Column]:
    """Each rule's vote on signals ``s``: 1 for good text, -1 for bad, 0 when the rule abstains.

    Rules that know one fault abstain on texts without it: the lack of one fault says little. Ordinary punctuation
    speaks for a text. Faults overlap, which is what tells the estimation how far each rule can be trusted.
    """

    def against(fault: Column) -> Column:
        return F.when(fault, -1).otherwise(0)

    words = F.greatest(s["n_words"], F.lit(1))
    return {
        "symbols": against(s["n_symbols"] > 0.3 * words),
        "repeated_runs": against(s["n_repeat_words"] > 0.2 * words),
        "repeated_lines": against(s["n_dup_lines"] > 0.3 * s["n_lines"]),
        "capitals": against(s["n_upper"] > 0.5 * s["n_letters"]),
        "word_length": against(~(s["word_chars"] / words).between(2, 20)),
        "marks": F.when(s["n_marks"] > 0.1 * s["word_chars"], -1).when(s["n_marks"] < 0.06 * s["word_chars"], 1).otherwise(0),
    }


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and for each rule how much a vote of -1, 0 or 1 adds to the log-odds of good."""

    prior: float
    weights: dict[str, tuple[float, float, float]]

    def probability(self, signals: Column) -> Column:
        """Posterior probability that a document with ``signals`` is good."""
        logit = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, vote in rule_votes(signals).items():
            against, abstained, for_it = self.weights[rule]
            logit = logit + F.when(vote == -1, against).when(vote == 1, for_it).otherwise(abstained)
        return 1 / (1 + F.exp(-logit))


def fit_votes(signals: DataFrame, column: str, rounds: int = 100) -> VoteModel:
    """Estimate from the votes on all rows of ``signals``, without labels, how far to trust each rule.

    Texts that fail the base rules take no part. Spark counts the distinct vote patterns (at most 3 to the number of rules, whatever the number of rows).
    Expectation-maximisation over those counts starts from the guess that documents with a vote against them are bad,
    and then finds how often each rule votes for, against or not at all on good and on bad documents. A vote never
    counts for the opposite of what it says. Without rows the model calls every document good.
    """
    votes = rule_votes(F.col(column))
    rows = signals.filter(~base_failed(F.col(column))).groupBy(*(v.alias(k) for k, v in votes.items())).count().collect()
    if not rows:
        return VoteModel(0.5, {k: (0.0, 0.0, 0.0) for k in votes})
    v = np.array([[r[k] for k in votes] for r in rows])
    n = np.array([r["count"] for r in rows], float)
    outcome = v[:, :, None] == np.array([-1, 0, 1])  # pattern, rule, vote
    good = np.where((v < 0).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        rate = [
            np.maximum((np.tensordot(n * share, outcome, 1) + 0.5) / (n @ share + 1.5), 1e-4) for share in (good, 1 - good)
        ]
        weight = np.log(rate[0] / rate[1])
        weight[:, 0], weight[:, 2] = np.minimum(weight[:, 0], 0), np.maximum(weight[:, 2], 0)
        prior = float(np.clip(n @ good / n.sum(), 0.05, 0.95))
        good = 1 / (1 + np.exp(-(math.log(prior / (1 - prior)) + np.tensordot(outcome, weight, 2))))
    return VoteModel(prior, {k: tuple(w) for k, w in zip(votes, weight.tolist(), strict=True)})


def keep_good(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, unchanged, that pass the base rules and are good with ``threshold`` probability.

    NULL, empty and word-less texts are dropped as too short. Repeated rows are judged alike.
    """
    name = "_signals"
    while name in documents.columns:
        name += "_"
    model = fit_votes(with_signals(documents.select("text"), name), name)
    s = F.col(name)
    return with_signals(documents, name).filter(~base_failed(s) & (model.probability(s) >= threshold)).drop(name)
