"""Toxicity scores from gradient-boosted trees over a few dense features.

Features are densities a reader could check by eye: listed insults, how close they stand to
"you", capitals, punctuation and masked spellings.  Trees are fitted on labelled documents and
an isotonic curve, fitted on labelled documents that the trees have not seen, turns their
margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.columns import with_row_key
from demandlab.session import materialize, ship_code_by_value

# Insults in English, German, French and Spanish.
INSULTS = frozenset(
    """
    idiot idiots stupid moron morons loser losers trash garbage scum clown clowns worthless pathetic disgusting
    dumb fool fools imbecile jerk ugly vermin filth filthy coward liar pig pigs rat creep freak
    dummkopf trottel abschaum versager widerlich wertlos dreckig
    crétin débile minable ordure salaud dégoûtant
    estúpido imbécil basura asqueroso inútil escoria payaso
    """.split()
)
YOU = frozenset("you your yours you're youre u ur du dich dir dein tu te toi ton vous votre tú ti usted".split())
# Digits and signs that stand for letters in masked spellings.
MASKS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
NEAR_WORDS = 5
FEATURES = (
    "insults", "insult_share", "distinct_insults", "insults_near_you", "masked_insults", "masked_share",
    "capital_share", "exclamations", "punctuation_share", "log_words",
)

# Labelled documents that the model is fitted on at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
THRESHOLD = 0.3


def features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    tokens = text.lower().split()
    n = max(len(tokens), 1)
    words = [t.strip(EDGES) for t in tokens]
    hits = [i for i, w in enumerate(words) if w in lexicon]
    mixed = [i for i, t in enumerate(words) if not t.isalpha() and any(map(str.isalpha, t))]
    unmasked = [i for i in mixed if words[i] not in lexicon and tokens[i].translate(MASKS).strip(EDGES) in lexicon]
    you = [i for i, w in enumerate(words) if w in YOU] if hits or unmasked else []
    insults = np.array(hits + unmasked, np.int64)
    near = np.count_nonzero(np.searchsorted(you, insults - NEAR_WORDS) < np.searchsorted(you, insults + NEAR_WORDS, "right")) if you else 0
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    signs = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    return [
        float(len(hits)), len(hits) / n, float(len({words[i] for i in hits})), float(near), float(len(unmasked)), len(mixed) / n,
        capitals / max(capitals + small, 1), counts[33] / n, signs / max(len(text), 1), float(np.log1p(len(tokens))),
    ]


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, min_toxic: int = 5, min_ratio: float = 20.0
) -> frozenset[str]:
    """Words that mark toxic documents among the labelled ones, with the listed insults.

    A word is taken when at least ``min_toxic`` toxic documents have it and its share among them is
    ``min_ratio`` times its share among the others.
    ``labels`` holds ``doc_id`` and ``label`` of a bounded sample, so it is broadcast, and the words are few.
    """
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))))
    counts = documents.join(F.broadcast(labels), "doc_id").select("label", word.alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    totals = labels.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return INSULTS
    ratio = (F.col("toxic") + 0.5) / totals["toxic"] / ((F.col("clean") + 0.5) / totals["clean"])
    marking = counts.where((F.col("toxic") >= min_toxic) & (ratio >= min_ratio))
    return INSULTS | {r["word"] for r in marking.select("word").collect()}


def toxicity_features(documents: DataFrame, lexicon: frozenset[str] = INSULTS) -> DataFrame:
    """``(doc_id, _id, _text_hash, features)`` for every document, in the order of ``FEATURES``; a null text counts as empty."""
    ship_code_by_value()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["doc_id", "_id", "_text_hash"]
        for batch in batches:
            # One text at a time becomes a Python object.
            found = pa.array([features(text.as_py() or "", lexicon) for text in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[key] for key in keys), found], [*keys, "features"])

    keyed = with_row_key(documents.select("doc_id", "text"))
    return keyed.mapInArrow(extract, "doc_id long, _id long, _text_hash long, features array<double>")


class ToxicityModel:
    """Trees and calibration; with labels of one kind only, the share of toxic ones for every text."""

    def __init__(self, trees, calibration, base_rate: float):
        self.trees, self.calibration, self.base_rate = trees, calibration, base_rate

    def score(self, extracted: DataFrame) -> DataFrame:
        """Replace ``features`` by ``score``, from 0 to 1."""
        if self.trees is None:
            return extracted.withColumn("score", F.lit(self.base_rate)).drop("features")
        margins = _margins(self.trees, extracted)
        return self.calibration.transform(margins).withColumn(
            "score", F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0))
        ).drop("margin", "calibrated")


def _margins(trees, extracted: DataFrame) -> DataFrame:
    scored = trees.transform(extracted.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("margin", vector_to_array("rawPrediction")[1]).drop(
        "vector", "features", "rawPrediction", "probability", "prediction"
    )


def sample_labels(labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 0) -> DataFrame:
    """``(doc_id, label, calibrates)`` of at most ``max_labelled`` labelled documents, those with the least hash of their id.

    Every fifth calibrates; the others teach the lexicon and the trees.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return materialize(
        known.orderBy(order, "doc_id").limit(max_labelled)
        .select("doc_id", F.col("toxic").cast("double").alias("label"), (F.pmod(order, F.lit(5)) == 0).alias("calibrates"))
    )


def fit_toxicity(sample: DataFrame, seed: int = 0) -> ToxicityModel:
    """Fit on ``(doc_id, features, label, calibrates)``."""
    counts = sample.groupBy("calibrates").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    parts = {r["calibrates"]: r for r in counts.collect()}
    n, toxic = sum(r["n"] for r in parts.values()), sum(r["toxic"] for r in parts.values())
    if any(part not in parts or not 0 < parts[part]["toxic"] < parts[part]["n"] for part in (False, True)):
        return ToxicityModel(None, None, toxic / n if n else 0.0)
    grown = sample.where(~F.col("calibrates")).withColumn("vector", array_to_vector("features"))
    trees = GBTClassifier(featuresCol="vector", maxIter=20, maxDepth=3, stepSize=0.2, seed=seed).fit(grown)
    curve = IsotonicRegression(featuresCol="margin", predictionCol="calibrated")
    return ToxicityModel(trees, curve.fit(_margins(trees, sample.where("calibrates"))), toxic / n)


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, _id, _text_hash, score, predicted)`` for every document; ``predicted`` is 1 from ``threshold`` on.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored) of the documents to learn
    from; a document labelled twice counts as toxic if either label says so.  Empty and null texts
    are scored like any other.  Rows are scored one by one, so repeated rows get equal scores.
    """
    known = sample_labels(labels)
    lexicon = learn_lexicon(documents, known.where(~F.col("calibrates")).drop("calibrates"))
    extracted = materialize(toxicity_features(documents, lexicon))
    model = fit_toxicity(materialize(extracted.join(F.broadcast(known), "doc_id")))
    return model.score(extracted).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
