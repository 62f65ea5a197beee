"""Toxicity scores from boosted trees over dense text features, with isotonic calibration.

The features are densities, which no text is too long or too short for: words of an insult
lexicon, insults addressed to someone (near a second-person pronoun), words in capitals,
punctuation, and words disguised with digits or signs. The lexicon is a list of common English
insults and, for all other languages and fashions, the word beginnings that labelled toxic
texts use and clean ones don't.

Labelled rows teach one thing each: half the word beginnings, the others the trees or the
calibration, so every step sees the ones before it at work on texts they did not learn from.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.rows import free_name
from brasa.session import materialize, read_table

TOXIC_FROM = 0.3
#: Most labelled rows to learn from, and most word beginnings to keep.
SAMPLE_ROWS = 100_000
LEXICON_SIZE = 5_000
STEM_LETTERS = (4, 5, 6, 8)
NEAR_WORDS = 5

#: Common English insults.
INSULTS = frozenset("""
    bastard bitch clown creep crap cretin degenerate dimwit disgusting dumb dumbass dunce fool
    freak garbage idiot imbecile jerk loser lowlife maggot moron nitwit pathetic pig scum
    scumbag shit shithead stupid trash ugly vermin worthless wretch
""".split())
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine euch euer ihr tu toi te ton ta tes vous
    votre vos tú ti usted ustedes vosotros vuestro
""".split())
#: Digits and signs that stand in for letters.
_DISGUISES = str.maketrans("013457@$!", "oieastasi")

_LISTED, _LEARNED, _YOU, _CAPITALS, _DISGUISED = (1 << i for i in range(5))
_CAPITAL_BYTES = bytes(range(65, 91))
_SIGN_BYTES = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_EDGES = "".join(chr(b) for b in _SIGN_BYTES) + "«»“”„‘’…¿¡"
_INNER = re.compile(r"[^\W\d_][\d@$!*#%&]+[^\W\d_]")


def stems(word: str) -> list[str]:
    """The beginnings of a word that a learned lexicon may hold; a whole short word ends in a mark."""
    return [word[:n] for n in STEM_LETTERS if len(word) >= n] or [word + "|"]


class _WordKinds(dict):
    """What each word seen so far counts as. Forgets all at 100,000 words to bound memory."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.learned = learned

    def __missing__(self, token: str) -> int:
        word = token.strip(_EDGES)
        plain = word.lower()
        kind = _YOU if plain in SECOND_PERSON else 0
        if _INNER.search(word):
            kind |= _DISGUISED
            clear = plain.translate(_DISGUISES)
            gap = re.compile(re.sub(r"[*#%&]+", ".+", re.escape(clear).replace("\\*", "*").replace("\\#", "#").replace("\\&", "&")))
            if clear in INSULTS or any(gap.fullmatch(x) for x in INSULTS):
                kind |= _LISTED
        if plain in INSULTS or plain.removesuffix("s") in INSULTS:
            kind |= _LISTED
        if any(s in self.learned for s in stems(plain)):
            kind |= _LEARNED
        if len(word) > 1 and word.isupper():
            kind |= _CAPITALS
        if len(self) >= 100_000:
            self.clear()
        self[token] = kind
        return kind


@lru_cache(maxsize=2)
def _kinds(learned: frozenset[str]) -> _WordKinds:
    return _WordKinds(learned)


def text_features(text: str, kinds: dict[str, int]) -> list[float]:
    """Rates per word or byte, each between 0 and 1, and the number of insults on a log scale."""
    found = np.frombuffer(bytes(map(kinds.__getitem__, text.split())), dtype=np.uint8)
    words = max(1, len(found))
    raw = text.encode("utf-8", "replace")
    size = max(1, len(raw))
    insults = np.flatnonzero(found & (_LISTED | _LEARNED))
    you = np.flatnonzero(found & _YOU)
    addressed = 0
    if len(insults) and len(you):
        at = np.searchsorted(you, insults)
        before, after = you[np.maximum(at - 1, 0)], you[np.minimum(at, len(you) - 1)]
        addressed = int(((np.abs(insults - before) <= NEAR_WORDS) | (np.abs(after - insults) <= NEAR_WORDS)).sum())
    share = [np.count_nonzero(found & kind) / words for kind in (_LISTED, _LEARNED, _CAPITALS, _DISGUISED)]
    return [*share, addressed / words, float(np.log1p(len(insults))),
            (size - len(raw.translate(None, _CAPITAL_BYTES))) / size, (size - len(raw.translate(None, _SIGN_BYTES))) / size]


def features_column(text: Column, learned: frozenset[str]) -> Column:
    """A text column's features as an array of doubles; null counts as empty."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        kinds = _kinds(learned)
        return pa.array([text_features(t.as_py() or "", kinds) for t in texts], pa.list_(pa.float64()))

    return features(text)


def _stems_column(text: Column) -> Column:
    """The distinct word beginnings of a text without nulls."""

    @F.arrow_udf("array<string>")
    def distinct_stems(texts: pa.Array) -> pa.Array:
        words = ({token.strip(_EDGES).lower() for token in text.as_py().split()} for text in texts)
        return pa.array([sorted({s for w in found if w for s in stems(w)}) for found in words], pa.list_(pa.string()))

    return distinct_stems(text)


def learned_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE, min_texts: int = 3) -> frozenset[str]:
    """Word beginnings found in at least `min_texts` toxic texts and far more often there than elsewhere.

    `labelled` has the columns text and toxic. Of those, the `size` most frequent are kept.
    """
    counted = labelled.groupBy("toxic").count().collect()
    totals = {row["toxic"]: row["count"] for row in counted}
    if len(totals) < 2:
        return frozenset()
    uses = labelled.select("toxic", F.explode(_stems_column(F.col("text"))).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    telling = (F.col("bad") >= min_texts) & (F.col("bad") / totals[1] >= 20 * (F.col("good") + 0.5) / totals[0])
    return frozenset(r["stem"] for r in uses.where(telling).orderBy(F.desc("bad"), "stem").limit(size).collect())


class ToxicityModel:
    """A fitted scorer. `score` adds a calibrated probability to any table with a text column."""

    def __init__(self, learned: frozenset[str], trees, calibration, share: float):
        self.learned, self.trees, self.calibration, self.share = learned, trees, calibration, share

    def raw(self, rows: DataFrame, features: str, out: str) -> DataFrame:
        """The trees' own probability, from a column of features."""
        names = {p: free_name(rows, f"trees_{p}") for p in ("vector", "raw", "probability", "prediction")}
        trees = self.trees.copy({self.trees.featuresCol: names["vector"], self.trees.rawPredictionCol: names["raw"],
                                 self.trees.probabilityCol: names["probability"], self.trees.predictionCol: names["prediction"]})
        done = trees.transform(rows.withColumn(names["vector"], array_to_vector(features)))
        return done.withColumn(out, vector_to_array(names["probability"])[1]).drop(*names.values())

    def score(self, docs: DataFrame, text: str = "text", out: str = "score") -> DataFrame:
        """`docs` with its columns and `out`, from 0 to 1. Without both labels it is the labels' share."""
        if self.trees is None:
            return docs.withColumn(out, F.lit(self.share))
        features = free_name(docs, "features")
        chance = free_name(docs, "chance")
        rows = self.raw(docs.withColumn(features, features_column(F.col(text), self.learned)), features, chance)
        if self.calibration is None:
            return rows.withColumn(out, F.col(chance)).drop(features, *({chance} - {out}))
        model = self.calibration.copy({self.calibration.featuresCol: chance, self.calibration.predictionCol: out})
        return model.transform(rows).drop(features, chance).withColumn(out, F.least(F.greatest(F.col(out), F.lit(0.0)), F.lit(1.0)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> ToxicityModel:
    """Learn from `labels` (`key`, toxic 0 or 1), of which a random `sample_rows` at most are used.

    Rows without label or key are no examples; of a key labelled twice the toxic label counts.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 20))
    part = F.element_at(F.array(*[F.lit(p) for p in (0, 0, 0, 1, 1, 2)]),
                        F.pmod(F.xxhash64(F.lit(seed + 1), key), F.lit(6)).cast("int") + 1).alias("part")
    sample = known.where(draw < share * (1 << 20)).select(key, "toxic", part)
    # At most about `sample_rows` small rows, so they can go to every executor.
    examples = materialize(docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(sample), key)
                           .select("text", "toxic", "part"), "toxicity")
    learned = learned_lexicon(examples.where("part = 0").select("text", "toxic"))
    rows = materialize(examples.where("part > 0").select(
        features_column(F.col("text"), learned).alias("features"), F.col("toxic").cast("double").alias("label"), "part"), "toxicity")
    classes = {(r["part"], r["label"]): r["count"] for r in rows.groupBy("part", "label").count().collect()}
    toxic = sum(n for (_, label), n in classes.items() if label)
    overall = toxic / max(1, sum(classes.values()))
    if not (classes.get((1, 0.0)) and classes.get((1, 1.0))):
        return ToxicityModel(learned, None, None, overall)
    vectors = rows.select(array_to_vector("features").alias("features"), "label", "part")
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=seed).fit(vectors.where("part = 1"))
    model = ToxicityModel(learned, trees, None, overall)
    if classes.get((2, 0.0)) and classes.get((2, 1.0)):
        checked = model.raw(rows.where("part = 2"), "features", "chance").select("chance", "label")
        model.calibration = IsotonicRegression(featuresCol="chance", labelCol="label").fit(checked)
    return model


def is_held_out(key: str) -> Column:
    """Rows kept for testing: a quarter, chosen by the checksum of their key."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def without_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of `docs` that score below `toxic_from`, as they were."""
    score = free_name(docs, "score")
    return fit_toxicity(docs, labels).score(docs, out=score).where(F.col(score) < toxic_from).select(*docs.columns)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, learned without the held-out quarter, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    scored = fit_toxicity(docs, labels).score(docs)
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
