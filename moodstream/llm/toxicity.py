"""Toxicity scores from a weighted grammar of clauses.

Small finite-state machines read a clause word by word: one notes a person
addressed or spoken of, one a negation, one reported speech. Composed into one
machine, they weigh each insult or threat by where it stands, so that a clause
counts rather than a word. Which words insult, and how strongly, is learnt from
labelled texts, as whole words or as word beginnings; a logistic curve over the
clause weights gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.inputs import read_table, texts

CLAUSE_END = re.compile(r"[.;:!?\n]")
WORD = re.compile(r"\w+|[\"“”«»„]")
STEMS = (4, 5, 6)
ABUSE, TARGET, NEGATION, REPORT, OTHER = "abuse", "target", "negation", "report", "other"

# Function words of English, German, French and Spanish by their part in a clause.
ROLES = {
    TARGET: "you your he she they him her them du dich dir ihr sie er euch tu toi vous il elle ils elles tú te vosotros usted él ella ellos",
    NEGATION: "not no never isn aren wasn nicht kein keine nie ne pas jamais aucun nunca jamás tampoco",
    REPORT: "said says called wrote quoted sagte sagt nannte schrieb dit disait écrit appelé dijo dice llamó escribió \" “ ” « » „",
}
# Words of threat, in force without any learning.
THREATS = {"kill": 3.0, "murder": 3.0, "umbringen": 3.0, "töten": 3.0, "tuer": 3.0, "matar": 3.0}

# A machine: for a state and a symbol, the next state and the factor on the symbol's weight.
Machine = dict[tuple[int, str], tuple[int, float]]
SYMBOLS = (ABUSE, TARGET, NEGATION, REPORT, OTHER)


def _machine(*changes: tuple[int, str, int, float], states: int) -> Machine:
    stay = {(s, x): (s, 1.0) for s in range(states) for x in SYMBOLS}
    return stay | {(s, x): (to, factor) for s, x, to, factor in changes}


AIMED = _machine((0, TARGET, 1, 1.0), (1, ABUSE, 1, 1.25), states=2)
# A negation reaches the next three words.
NEGATED = _machine(*[(s, NEGATION, 3, 1.0) for s in range(4)],
                   *[(s, x, s - 1, 0.6 if x == ABUSE else 1.0) for s in (1, 2, 3) for x in (ABUSE, TARGET, REPORT, OTHER)], states=4)
REPORTED = _machine((0, REPORT, 1, 1.0), (1, ABUSE, 1, 0.7), states=2)


def compose(a: Machine, b: Machine) -> Machine:
    """The machine that runs both at once; the factors multiply."""
    many = 1 + max(s for s, _ in b)
    out = {}
    for (s, x), (t, y) in product(a, b):
        if x == y:
            (s2, f), (t2, g) = a[s, x], b[t, x]
            out[s * many + t, x] = (s2 * many + t2, f * g)
    return out


GRAMMAR = compose(compose(AIMED, NEGATED), REPORTED)
ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}


def _forms(word: str) -> list[str]:
    """What may be listed for a word: itself, and its beginnings marked with ``*``."""
    return [word, *[word[:k] + "*" for k in STEMS if len(word) > k]]


def clause_weights(text: str, lexicon: dict[str, float]) -> list[float]:
    """The weight of each clause that holds abuse."""
    found = []
    for clause in CLAUSE_END.split(text.lower()):
        words = WORD.findall(clause)
        hits = {}
        for k, w in enumerate(words):
            known = [lexicon[form] for form in _forms(w) if form in lexicon]
            if known:
                hits[k] = max(known)
        if hits:
            state, weight = 0, 0.0
            for k, w in enumerate(words):
                symbol = ABUSE if k in hits else ROLE_OF.get(w, OTHER)
                state, factor = GRAMMAR[state, symbol]
                weight += factor * hits.get(k, 0.0)
            found.append(weight)
    return found


def _features(weights: list[float]) -> tuple[float, float]:
    return max(weights, default=0.0), float(np.log1p(sum(weights)))


def learn_lexicon(labelled: DataFrame, most: int = 5000) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with the lower bound of their log-odds.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). At most ``most`` entries, the strongest.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({form for w in set(WORD.findall(text.lower())) if len(w) > 2 for form in _forms(w)})
        for toxic, forms in seen.items():
            yield pd.DataFrame({"form": pd.Series(list(forms), dtype=object), "n0": [n * (1 - toxic) for n in forms.values()], "n1": [n * toxic for n in forms.values()]})

    totals = labelled.agg(F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1")).first()
    odds = F.log((F.col("n1") + 0.5) / (totals.n1 + 1.0)) - F.log((F.col("n0") + 0.5) / (totals.n0 + 1.0))
    doubt = F.sqrt(1 / (F.col("n1") + 0.5) + 1 / (F.col("n0") + 0.5))
    forms = (labelled.select("text", "toxic").mapInPandas(count, "form string, n0 long, n1 long")
             .groupBy("form").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).where("n1 > 3")
             .withColumn("weight", odds - 1.5 * doubt).where("weight > 2.5").orderBy(F.desc("weight"), "form").limit(most))
    rows = {r.form: r for r in forms.collect()}
    # A beginning is listed for what it adds: not where nearly all its texts have one and the same word.
    one_word = {stem for form, r in rows.items() for stem in _forms(form)[1:]
                if not form.endswith("*") and stem in rows and 10 * r.n1 >= 7 * rows[stem].n1}
    return THREATS | {form: r.weight for form, r in rows.items() if form not in one_word}


def _fit(features: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, with a small pull to zero."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, pull = np.zeros(x.shape[1]), np.diag([1e-3, *[0.05] * features.shape[1]])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - pull @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, max_labelled: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` up), one row per row of ``docs``.

    Learns from up to ``max_labelled`` labelled texts outside ``held_out`` (a
    condition on doc_id), drawn by a hash of the id; only the text is scored. A
    null or empty text has no abuse and gets the lowest score. Without labels
    only threats count.
    """
    docs = texts(docs)
    spark = docs.sparkSession
    drawn = (labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null").where(~held_out)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = docs.join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    lexicon = spark.sparkContext.broadcast(learn_lexicon(labelled))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lexicon.value
        for batch in batches:
            out = pd.DataFrame([_features(clause_weights(x, known)) for x in batch["text"]], columns=["strongest", "total"], index=batch.index)
            yield pd.concat([batch.drop(columns="text"), out], axis=1)

    sample = labelled.mapInPandas(features, "toxic int, strongest double, total double").toPandas()
    if sample["toxic"].nunique() == 2:
        curve = _fit(sample[["strongest", "total"]].to_numpy(), sample["toxic"].to_numpy(float))
    else:
        curve = np.array([-4.0, 1.0, 1.0])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    z = curve[0] + curve[1] * F.col("strongest") + curve[2] * F.col("total")
    scored = docs.mapInPandas(features, f"doc_id {id_type}, strongest double, total double").withColumn("score", 1 / (1 + F.exp(-z)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), held_out)
