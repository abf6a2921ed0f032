"""Toxicity scores by boosted trees over a few dense features of a text.

The features are rates, so that texts of any length compare: words of an insult
lexicon, the same after undoing look-alike characters, words that the labelled
rows show to be toxic, how near an insult stands to a second-person pronoun,
capitals, punctuation and obfuscated words.  Isotonic regression on rows that the
trees haven't seen turns their output into a probability.

Insults differ by language and time, so the labelled rows name further toxic words.
They are dealt into ``FOLDS`` parts by a hash of the text.  While fitting, each part
uses the words that the other parts name, as a new text would.  All parts but the
last fit the trees and the last one calibrates.

Null texts count as empty; an empty text has all features 0 and gets the score
that follows from those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.storage import scratch_folder

#: Labelled rows that are used at most.
MAX_LABELLED = 50_000
#: Words that are learned from the labelled rows at most.
MAX_LEARNED = 500

#: Insults in English, German, French and Spanish.
INSULTS = frozenset(
    """
    clown disgusting dumb fool freak garbage idiot idiots imbecile loser losers moron morons pathetic
    scum stupid trash ugly vermin worthless
    abschaum dumm dummkopf ekelhaft idiotisch trottel versager widerlich wertlos
    abruti connard crétin débile imbécile minable ordure pourriture raclure
    asqueroso basura escoria estúpido idiota imbécil inútil patético tonto
    """.split()
)
#: Second-person pronouns of the same languages.
PRONOUNS = frozenset("you your yours yourself du dich dir dein deine euch tu toi te ton ta vous votre tú ti usted vosotros".split())

_PUNCTUATION = str.maketrans({c: " " for c in ".,;:!?\"'()[]{}<>|#%&*$/\\¡¿“”„‘’‚«»‹›—–…"})
#: What look-alike characters stand for; a 1 can be an i or an l.
_LOOK_ALIKES = str.maketrans("013457@$", "oieastas"), str.maketrans("013457@$", "oleastas")
#: Words that mix letters with look-alike characters in any order, or have stars inside.
_OBFUSCATED = re.compile(
    r"(?<![\w@$])(?:[^\W\d_]++(?:[0-9@$]|\*++[^\W_])|[0-9@$]++[^\W\d_])(?:[\w@$]|\*++(?=\w))*+"
)
FOLDS = 5


def _least_distance(some: list[int], others: list[int]) -> int:
    """Between a number of each list; both are in order and not empty."""
    i = k = 0
    least = abs(some[0] - others[0])
    while i < len(some) and k < len(others):
        least = min(least, abs(some[i] - others[k]))
        if some[i] < others[k]:
            i += 1
        else:
            k += 1
    return least


def undisguised(word: str) -> str:
    """The insult that a lower-case ``word`` with look-alike characters or stars stands for, or the word itself."""
    for letters in _LOOK_ALIKES:
        if (plain := word.translate(letters)) in INSULTS:
            return plain
    if "*" in word:
        for insult in sorted(INSULTS):
            if len(insult) == len(word) and all(a in ("*", b) for a, b in zip(word, insult)):
                return insult
    return word


def text_features(text: str, *learned: frozenset[str]) -> list[list[float]]:
    """The features of a text, once for each set of ``learned`` toxic words."""
    lower = text.lower()
    disguised = _OBFUSCATED.findall(lower)
    plain = 0
    if disguised:
        plain = sum(undisguised(word) in INSULTS for word in disguised)
        lower = _OBFUSCATED.sub(lambda match: undisguised(match[0]), lower)
    words = lower.translate(_PUNCTUATION).split()
    if not words:
        return [[0.0] * 10 for _ in learned]
    insults = [i for i, word in enumerate(words) if word in INSULTS]
    near = 0.0
    if insults and (spoken := [i for i, word in enumerate(words) if word in PRONOUNS]):
        near = 1 / _least_distance(insults, spoken)
    n = len(words)
    common = [
        # A count of few values lets the trees tell one insult in a long text from none.
        float(min(len(insults), 10)),
        len(insults) / n,
        plain / n,
        near,
        sum(map(str.isupper, text)) / len(text),
        sum(map(text.count, "!?")) / len(text),
        sum(map(text.count, "#*$%&|<>")) / len(text),
        len(disguised) / n,
    ]
    found = [sum(map(some.__contains__, words)) for some in learned]
    return [[*common, float(min(hits, 10)), hits / n] for hits in found]


def toxic_words(labelled: DataFrame) -> list[frozenset[str]]:
    """Words of ``labelled`` (text, toxic, fold) that mark toxic texts.

    At least three toxic texts and one in 200 have such a word, and at most a tenth as
    many clean ones.  The last set is of all folds; set k leaves fold k out.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    by_fold = [
        F.sum(F.when(F.col("fold") == k, value).otherwise(0)) for value in (F.col("toxic"), F.lit(1.0)) for k in range(FOLDS)
    ]
    sizes = labelled.groupBy("fold").agg(F.sum("toxic")).collect()
    toxic_texts = np.zeros(FOLDS)
    for fold, n in sizes:
        toxic_texts[fold] = n
    table = (
        labelled.select("toxic", "fold", words.alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("n_toxic"), F.count(F.lit(1)).alias("n"), F.array(*by_fold).alias("by_fold"))
        .where((F.col("n_toxic") >= 3) & (5 * (F.col("n") - F.col("n_toxic")) <= F.col("n_toxic")))
        .orderBy(F.desc("n_toxic"), "word")
        .limit(MAX_LEARNED)
        .collect()
    )
    out = []
    for left_out in range(FOLDS + 1):
        used = np.arange(FOLDS) != left_out
        least = max(3, toxic_texts[used].sum() / 200)
        chosen = set()
        for row in table:
            toxic, n = np.array(row.by_fold).reshape(2, FOLDS)[:, used].sum(axis=1)
            if toxic >= least and 10 * (n - toxic) <= toxic:
                chosen.add(row.word)
        out.append(frozenset(chosen))
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text), from 0 to 1.

    ``labels`` has (doc_id, toxic), 0 or 1; rows with a null are left out.  With
    labels of one kind only, that kind is every text's score.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
    )
    share = 0.98 * MAX_LABELLED / max(labels.count(), 1)
    labels = labels.sample(share, seed=11) if share < 1 else labels
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")
    # At most MAX_LABELLED rows, so they can go to every task.
    labels = F.broadcast(labels.limit(MAX_LABELLED).checkpoint())
    learned = toxic_words(docs.select("doc_id", "text", fold).join(labels, "doc_id"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [
                text_features(text, learned[FOLDS], learned[fold]) for text, fold in zip(batch["text"], batch["fold"])
            ]
            out = pd.DataFrame(pairs, columns=["features", "fitting"])
            yield out.assign(doc_id=batch["doc_id"].array, fold=batch["fold"].array)

    path = scratch_folder(docs.sparkSession, "features")
    docs.select("doc_id", fold, "text").mapInPandas(
        features, f"doc_id {kind}, fold INT, features ARRAY<DOUBLE>, fitting ARRAY<DOUBLE>"
    ).write.parquet(path)
    table = docs.sparkSession.read.parquet(path)
    labelled = table.join(labels, "doc_id").select(
        "fold", array_to_vector("fitting").alias("features"), F.col("toxic").alias("label")
    )
    labelled = labelled.coalesce(4).checkpoint()
    table = table.select("doc_id", array_to_vector("features").alias("features"))
    kinds = [row.label for row in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        return table.select("doc_id", F.lit(kinds[0] if kinds else 0.0).alias("score"))
    fitted, held = labelled.where(F.col("fold") < FOLDS - 1), labelled.where(F.col("fold") == FOLDS - 1)
    if held.isEmpty() or fitted.select("label").distinct().count() < 2:
        fitted = held = labelled
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=5, checkpointInterval=-1).fit(fitted)
    raw = vector_to_array(F.col("probability"))[1]

    def probability(frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("raw", raw)

    calibration = IsotonicRegression(featuresCol="raw").fit(probability(held).select("raw", "label"))
    scored = calibration.transform(probability(table).select("doc_id", "raw"))
    return scored.select("doc_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
