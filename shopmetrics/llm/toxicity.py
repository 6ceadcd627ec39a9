"""Toxicity scores by weak supervision.

1. Terms that mark toxic documents are counted per language over all labelled ones: words and word
   beginnings that are far more frequent in toxic ones. Beginnings also catch inflected forms and compounds.
2. The terms are dealt to many small lexicon voters, and pattern voters look at the form of the text. They vote on every
   document. A label model estimates their accuracies and correlations from how they agree. The annotators' label, where
   there is one, is one more vote that may be wrong.
3. A linear classifier over the terms and patterns is trained on the model's posterior labels of a bounded sample of
   labelled documents. It scores every document.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shopmetrics.llm.common import counted, read_table, saved
from shopmetrics.llm.label_model import fit_label_model

WORD = re.compile(r"[^\W\d_]+")
SHOUT = re.compile(r"\b[A-ZÀ-ÖØ-Þ]{2,}[.,]?!!")
BEGINNINGS = (4, 6)
LEXICON_VOTERS = 8
LEAST_DOCUMENTS = 4  # toxic ones of a language that a term has to mark
TIMES_MORE = 15  # how much more frequent it has to be among them than among others


def terms_of(text: str) -> set[str]:
    """Distinct lower-case words of a text, and the beginnings of longer ones, marked by a hyphen."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in BEGINNINGS))


def patterns_of(text: str) -> tuple[bool, bool]:
    """Shouting: words in capitals with exclamation marks, several of them; any repeated exclamation marks."""
    return len(SHOUT.findall(text)) >= 5, "!!" in text


@dataclass
class ToxicityModel:
    """Log-odds of toxic: bias plus the weights of the terms and patterns that a text has."""
    bias: float = -3.0
    terms: dict[str, float] = field(default_factory=dict)
    patterns: tuple[float, float] = (0.0, 0.0)

    def score(self, text: str) -> float:
        odds = self.bias + sum(w for w, has in zip(self.patterns, patterns_of(text)) if has)
        odds += sum(map(self.terms.__getitem__, self.terms.keys() & terms_of(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def marking_terms(labelled: DataFrame, most: int) -> list[str]:
    """Terms whose share among a language's toxic texts exceeds that among its others by far more than chance allows, the
    clearest first. ``labelled`` holds lang, toxic and terms."""
    toxic = F.count_if("toxic").cast("double")
    sizes = labelled.groupBy("lang").agg(toxic.alias("n_toxic"), (F.count(F.lit(1)) - toxic).alias("n_others"))
    counts = labelled.select("lang", "toxic", F.explode("terms").alias("term")).groupBy("lang", "term").agg(
        toxic.alias("n"), (F.count(F.lit(1)) - toxic).alias("others")).where(F.col("n") >= LEAST_DOCUMENTS)
    shares = counts.join(sizes, counts["lang"].eqNullSafe(sizes["lang"])).select(
        "term", "n_toxic", (F.col("n") / F.col("n_toxic")).alias("share"),
        ((F.col("others") + 0.5) / F.greatest("n_others", F.lit(1.0))).alias("base"))
    distance = (F.col("share") - F.col("base")) / F.sqrt((F.col("base") + F.col("share")) / F.col("n_toxic"))
    clear = shares.withColumn("distance", distance).where((F.col("share") > TIMES_MORE * F.col("base")) & (F.col("distance") > 1.9))
    best = clear.groupBy("term").agg(F.max("distance").alias("distance")).orderBy(F.desc("distance"), "term").limit(most)
    return [r.term for r in best.collect()]


class Voters:
    """Lexicon voters over shares of the terms, and one voter per pattern. A voter without a mark abstains; only a text
    without any term gets a vote against."""

    def __init__(self, terms: list[str]):
        self.terms = {term: k for k, term in enumerate(terms)}

    def votes(self, found: set[str], patterns: tuple[bool, bool]) -> tuple[int, ...]:
        places = [self.terms[t] for t in found & self.terms.keys()]
        lexicons = {k % LEXICON_VOTERS for k in places}
        return (*(int(k in lexicons) for k in range(LEXICON_VOTERS)), *map(int, patterns), 0 if places else -1)


def _count_votes(docs: DataFrame, labels: DataFrame, voters: Voters) -> dict[tuple[int, ...], int]:
    """How often each combination of votes occurs among all documents. The label comes last, 0 where there is none."""
    @pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([voters.votes(terms_of(t or ""), patterns_of(t or "")) for t in texts], dtype=object)

    votes = docs.select("doc_id", vote("text").alias("votes")).join(labels, "doc_id", "left")
    label = F.when(F.col("toxic"), 1).when(~F.col("toxic"), -1).otherwise(0)
    counts = votes.groupBy("votes", label.alias("label")).count()  # bounded by the number of voters
    return {(*r["votes"], r["label"]): r["count"] for r in counts.collect()}


def train_toxicity(docs: DataFrame, labels: DataFrame, most_terms: int = 2000, most_rows: int = 6000) -> ToxicityModel:
    """Fit on documents (doc_id, text, lang) and the labels (doc_id, toxic) of some of them.

    The classifier is fitted on at most ``most_rows`` labelled documents, chosen by a hash of their id; everything else
    covers all rows. Null labels don't count, of several labels of an id the highest does. Without toxic and other rows to learn
    from, every text gets the same low score."""
    known = saved(labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")))

    @pandas_udf("array<string>")
    def terms_in(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms_of(t or "")) for t in texts], dtype=object)

    @pandas_udf("array<boolean>")
    def patterns_in(texts: pd.Series) -> pd.Series:
        return pd.Series([patterns_of(t or "") for t in texts], dtype=object)

    labelled = saved(docs.select("doc_id", "text", "lang").join(counted(known), "doc_id").select(
        "doc_id", "lang", "toxic", terms_in("text").alias("terms"), patterns_in("text").alias("patterns")))
    terms = marking_terms(labelled, most_terms)
    if not terms or not labelled.where("NOT toxic").head(1):
        return ToxicityModel()
    voters = Voters(terms)
    counts = _count_votes(docs, known, voters)
    labelled_votes = {toxic: sum(n for votes, n in counts.items() if votes[-1] == toxic) for toxic in (1, -1)}
    prior = labelled_votes[1] / max(1, sum(labelled_votes.values()))
    model = fit_label_model(counts, prior=min(0.5, max(0.01, prior)))
    marks = F.array_intersect("terms", F.array(*map(F.lit, terms)))
    # The share of all hashes that holds about most_rows comes first, so that few more rows than these ever reach the driver.
    places = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = min(1.0, 1.1 * most_rows / labelled.count())
    sample = labelled.select("doc_id", "toxic", "patterns", marks.alias("terms")).where(places < int(share * (1 << 30))).orderBy(
        places, "doc_id").limit(most_rows).select("toxic", "patterns", "terms").collect()
    has = np.zeros((len(sample), len(terms) + 2), np.float32)
    target = np.zeros(len(sample), np.float32)
    for row, (toxic, patterns, found) in enumerate(sample):
        has[row, [voters.terms[t] for t in found]] = 1
        has[row, len(terms):] = patterns
        target[row] = model.probability((*voters.votes(set(found), tuple(patterns)), 1 if toxic else -1))
    weights, bias = _fit_linear(has, target)
    return ToxicityModel(bias, {t: float(w) for t, w in zip(terms, weights) if w}, tuple(map(float, weights[-2:])))


def _fit_linear(has: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities by Newton steps. The last weight is the bias, which isn't damped."""
    inputs = np.hstack([has, np.ones((len(has), 1))]).astype(np.float64)
    damping = np.full(inputs.shape[1], ridge)
    damping[-1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - target) + damping * weights
        curve = (inputs * np.maximum(chance * (1 - chance), 1e-6)[:, None]).T @ inputs + np.diag(damping)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return weights[:-1], float(weights[-1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every document row. Null and empty texts get the score of a text without any marks."""
    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return docs.select("doc_id", score("text").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. Every third document, by a checksum of its id, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
