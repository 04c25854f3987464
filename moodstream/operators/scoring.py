"""Compound sentiment score in [-1, 1] from a lexicon and valence rules.

The rules follow the published lexicon-and-rules method of Hutto and Gilbert
(ICWSM 2014): capitals, degree words, negation, a contrast word, emphasis by
'!' and '?', and a normalisation to [-1, 1]. Constants are parameters.

Two equivalent forms:

* :func:`score_sentiment` adds the score as a column expression that runs
  inside the JVM with no shuffle: the text is split, each token is looked up
  in a constant map built from the (size-checked) lexicon, and one
  ``aggregate`` walks the tokens. A lexicon too large for a map is joined.
* :func:`sentiment_udf` is a vectorised pandas UDF for append-only streams;
  the lexicon is broadcast and loaded once per task.

Both end in :func:`finish_score`, so they round alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import ASCII_PUNCTUATION, WHITE_SPACE, py_pieces, py_token
from moodstream.operators.lexicon import MAX_MAP_ENTRIES, HashedLookup, load_lexicon, load_modifiers


OTHER_WHITE_SPACE = WHITE_SPACE.replace(" ", "")


@dataclass(frozen=True)
class ValenceRules:
    """Constants of the valence rules (the published defaults)."""
    caps_boost: float = 0.733
    degree_step: float = 0.293
    distance_scales: tuple = (1.0, 0.95, 0.9)
    negation: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclaim_step: float = 0.292
    exclaim_max: int = 4
    question_step: float = 0.18
    question_many: float = 0.96
    alpha: float = 15.0
    sum_decimals: int = 9
    score_decimals: int = 4


DEFAULT_RULES = ValenceRules()


# ---------------------------------------------------------------- JVM form --

def token_array(text: Column) -> Column:
    """Split on Unicode white space, strip outer ASCII punctuation unless fewer
    than two characters would remain, and drop tokens of one code point."""
    def clean(tok: Column) -> Column:
        stripped = F.btrim(tok, F.lit(ASCII_PUNCTUATION))
        return F.when(F.char_length(stripped) >= 2, stripped).otherwise(tok)
    # Every white-space character becomes a space (a character map, much
    # cheaper than a regular-expression split); runs of spaces leave empty
    # pieces, which the length filter drops.
    spaced = F.translate(text, OTHER_WHITE_SPACE, " " * len(OTHER_WHITE_SPACE))
    return F.filter(F.transform(F.split(spaced, " "), clean), lambda t: F.char_length(t) >= 2)


def is_upper_token(tok: Column, low: Column | None = None) -> Column:
    """At least one capital and no lower-case letter."""
    low = F.lower(tok) if low is None else low
    return (low != tok) & (F.upper(tok) == tok)


def modifier_kind(low: Column, modifiers: HashedLookup) -> Column:
    """Kind of a lower-cased token: a listed modifier, or a negator ending in n't."""
    return F.coalesce(modifiers.get(low), F.when(low.endswith("n't"), F.lit("negator")))


def token_items(tokens: Column, lexicon: HashedLookup, modifiers: HashedLookup) -> Column:
    """Per token: modifier kind ``k``, base valence ``v`` (0 for modifiers and
    unknown words) and whether it is upper case ``u``."""
    def item(tok: Column) -> Column:
        low = F.lower(tok)
        kind = modifier_kind(low, modifiers)
        base = F.when(kind.isNull(), F.coalesce(lexicon.get(low), F.lit(0.0))).otherwise(F.lit(0.0))
        return F.struct(kind.alias("k"), base.alias("v"), is_upper_token(tok, low).alias("u"))
    return F.transform(tokens, item)


def sum_items(items: Column, rules: ValenceRules = DEFAULT_RULES) -> Column:
    """Sum of rule-adjusted valences, before emphasis and normalisation."""
    contrast_at = F.array_position(F.transform(items, lambda x: x["k"]), "contrast")
    return sum_valences(valence_items(items), caps_differ(items), contrast_at, rules)


def caps_differ(items: Column) -> Column:
    """Some tokens are upper case, but not all."""
    n_upper = F.size(F.filter(items, lambda x: x["u"]))
    return (n_upper > 0) & (n_upper < F.size(items))


def valence_items(items: Column) -> Column:
    """The tokens that have a valence, each with its position ``i`` (from 1) and
    the items of the three tokens before it, ``b1`` being the nearest. All others add nothing to the sum."""
    def item(x: Column, i: Column) -> Column:
        before = [F.get(items, i - d).alias(f"b{d}") for d in (1, 2, 3)]
        return F.when(x["v"] != 0, F.struct(x["v"].alias("v"), x["u"].alias("u"), (i + 1).alias("i"), *before))
    return F.filter(F.transform(items, item), lambda x: x.isNotNull())


def sum_valences(valences: Column, caps: Column, contrast_at: Column, rules: ValenceRules = DEFAULT_RULES) -> Column:
    """The sum over :func:`valence_items`, given whether capitals count and the position of the contrast word (0: none)."""
    zero = F.struct(F.lit(0.0).alias("s"), caps.alias("cd"), contrast_at.alias("c"))

    def step(acc: Column, x: Column) -> Column:
        boost = F.when(acc["cd"] & x["u"], F.lit(rules.caps_boost)).otherwise(F.lit(0.0))
        v = x["v"] + F.signum(x["v"]) * boost
        for d, scale in enumerate(rules.distance_scales, 1):
            v = _modify(v, x[f"b{d}"]["k"], scale, rules)
        weight = (F.when(acc["c"] == 0, F.lit(1.0))
                   .when(x["i"] < acc["c"], F.lit(rules.before_contrast))
                   .when(x["i"] > acc["c"], F.lit(rules.after_contrast))
                   .otherwise(F.lit(1.0)))
        return F.struct((acc["s"] + v * weight).alias("s"), acc["cd"].alias("cd"), acc["c"].alias("c"))

    return F.aggregate(valences, zero, step, lambda acc: acc["s"])


def _modify(v: Column, kind: Column, scale: float, rules: ValenceRules) -> Column:
    # v * mult + sign(v) * add: a degree word moves v in its own direction,
    # a negator multiplies it; zero stays zero.
    mult = F.when(kind == "negator", F.lit(rules.negation)).otherwise(F.lit(1.0))
    add = (F.when(kind == "up", F.lit(rules.degree_step * scale))
            .when(kind == "down", F.lit(-rules.degree_step * scale))
            .otherwise(F.lit(0.0)))
    return F.when(kind.isNull(), v).otherwise(v * mult + F.signum(v) * add)


def finish_score(raw_sum: Column, text: Column, rules: ValenceRules = DEFAULT_RULES) -> Column:
    """Round the sum, add '!' / '?' emphasis away from zero, normalise to
    [-1, 1] and round. Null text or no tokens score 0.0."""
    s = F.round(F.coalesce(raw_sum, F.lit(0.0)), rules.sum_decimals)
    bangs = F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))
    quest = F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit("")))
    emphasis = (F.least(bangs, F.lit(rules.exclaim_max)) * F.lit(rules.exclaim_step)
                + F.when(quest > 3, F.lit(rules.question_many))
                   .when(quest > 1, quest * F.lit(rules.question_step))
                   .otherwise(F.lit(0.0)))
    emphasised = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(F.lit(0.0))
    score = F.round(emphasised / F.sqrt(emphasised * emphasised + F.lit(rules.alpha)), rules.score_decimals)
    return F.when(text.isNull(), F.lit(0.0)).otherwise(F.coalesce(score, F.lit(0.0)))


def sentiment_column(text: Column, lexicon: HashedLookup, modifiers: HashedLookup,
                     rules: ValenceRules = DEFAULT_RULES) -> Column:
    """The score as one column expression (constant lexicon and modifier lookups)."""
    return finish_score(sum_items(token_items(token_array(text), lexicon, modifiers), rules), text, rules)


class Scorer:
    """A loaded lexicon and modifier list, ready to score text columns.

    ``lexicon_raw`` and ``modifiers_raw`` are the raw tables; they are
    normalised with :func:`load_lexicon` and :func:`load_modifiers`. The
    normalised lexicon is shipped as a constant map when it has at most
    ``max_map_entries`` tokens; otherwise scoring joins it. ``engine``
    chooses the JVM column expression (default) or the vectorised Python UDF.
    """

    def __init__(self, lexicon_raw: DataFrame, modifiers_raw: DataFrame,
                 rules: ValenceRules = DEFAULT_RULES, max_map_entries: int = MAX_MAP_ENTRIES,
                 engine: str = "jvm"):
        if engine not in ("jvm", "python"):
            raise ValueError("engine is 'jvm' or 'python'")
        self.engine = engine
        self.rules = rules
        self._built: dict[str, tuple] = {}
        self._raw_sum = None
        self.lexicon = load_lexicon(lexicon_raw)
        self.modifiers = load_modifiers(modifiers_raw)
        self.modifier_lookup = HashedLookup(self.modifiers, "word", F.col("kind"), "string")
        self.modifier_dict = self.modifier_lookup.entries
        try:
            self.lexicon_lookup = HashedLookup(self.lexicon, "token", F.col("valence"), "double",
                                               max_entries=max_map_entries)
            self.lexicon_dict = self.lexicon_lookup.entries
        except ValueError:
            self.lexicon_lookup = None
            self.lexicon_dict = None

    @property
    def lexicon_in_plan(self) -> bool:
        return self.lexicon_lookup is not None

    def column(self, text: Column) -> Column:
        if self.lexicon_lookup is None:
            raise ValueError("lexicon too large to ship with the plan; use score()")
        return sentiment_column(text, self.lexicon_lookup, self.modifier_lookup, self.rules)

    def with_matches(self, df: DataFrame, text: str = "text", out: str = "matches") -> DataFrame:
        """Adds the lower-cased tokens that are lexicon words, repeats kept."""
        lows = F.transform(token_array(F.col(text)), lambda t: F.lower(t))
        if self.lexicon_lookup is not None:
            return df.withColumn(out, F.filter(lows, self.lexicon_lookup.contains))
        texts = df.select(F.col(text).alias("_text")).where("_text is not null").distinct()
        tokens = texts.select("_text", F.explode(F.transform(token_array(F.col("_text")), lambda t: F.lower(t))).alias("token"))
        found = tokens.join(self.lexicon.select("token"), "token").groupBy("_text").agg(F.collect_list("token").alias(out))
        return df.join(found, df[text] == found["_text"], "left").drop("_text").withColumn(out, F.coalesce(out, F.array()))

    def with_valence(self, df: DataFrame, out: str) -> DataFrame:
        """Adds the valence of the column ``token``, null for other words."""
        if self.lexicon_lookup is not None:
            return df.withColumn(out, self.lexicon_lookup.get(F.col("token")))
        return df.join(self.lexicon.select("token", F.col("valence").alias(out)), "token", "left")

    def score(self, df: DataFrame, text: str = "text", out: str = "sentiment_score") -> DataFrame:
        """Adds the score column. No shuffle unless the lexicon must be joined.

        With ``engine="python"`` the vectorised UDF computes the same score
        (it needs pandas and pyarrow on the executors).
        """
        if self.engine == "python" and self.lexicon_dict is not None:
            return df.withColumn(out, self.udf_column(F.col(text)))
        if self.lexicon_lookup is not None:
            # Three projections: per-token items, their rule-adjusted sum, the
            # final score. Each is referenced several times by the next, so
            # the optimizer keeps them apart and evaluates each once per row.
            items, total, score = self._expressions(text)
            return (df.withColumn("_items", items)
                      .withColumn("_sum", total)
                      .withColumn(out, score)
                      .drop("_items", "_sum"))
        return self._score_by_join(df, text, out)

    def _expressions(self, text: str) -> tuple[Column, Column, Column]:
        """The three scoring expressions for a text column (built once, reused)."""
        cached = self._built.get(text)
        if cached is None:
            cached = (token_items(token_array(F.col(text)), self.lexicon_lookup, self.modifier_lookup),
                      sum_items(F.col("_items"), self.rules),
                      finish_score(F.col("_sum"), F.col(text), self.rules))
            self._built[text] = cached
        return cached

    def with_items(self, df: DataFrame, text: str = "text", out: str = "items") -> DataFrame:
        """Adds each token's modifier kind, base valence and case, as :func:`sum_items` takes them."""
        if self.lexicon_lookup is not None:
            return df.withColumn(out, self._expressions(text)[0])
        found = self._items_by_join(df, text).withColumnRenamed("_items", out)
        return df.join(found, df[text].eqNullSafe(found["_text"]), "left").drop("_text")

    def _items_by_join(self, df: DataFrame, text: str) -> DataFrame:
        # Distinct texts are exploded to tokens, joined to the lexicon on the
        # lower-cased token and regrouped per text (a group holds one text's
        # tokens). Adaptive execution splits hot texts.
        texts = df.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).distinct()
        toks = texts.select("_text", F.posexplode(token_array(F.col("_text"))).alias("pos", "tok"))
        toks = toks.withColumn("low", F.lower("tok"))
        lex = self.lexicon.select(F.col("token").alias("low"), F.col("valence").alias("lex_v"))
        joined = toks.join(lex, "low", "left")
        kind = modifier_kind(F.col("low"), self.modifier_lookup)
        item = F.struct(F.col("pos"), kind.alias("k"),
                        F.when(kind.isNull(), F.coalesce(F.col("lex_v"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("v"),
                        is_upper_token(F.col("tok")).alias("u"))
        grouped = joined.groupBy("_text").agg(F.array_sort(F.collect_list(item)).alias("_items"))
        return grouped.select("_text", F.transform("_items", lambda x: F.struct(x["k"].alias("k"), x["v"].alias("v"), x["u"].alias("u"))).alias("_items"))

    def _score_by_join(self, df: DataFrame, text: str, out: str) -> DataFrame:
        sums = self._items_by_join(df, text).select("_text", sum_items(F.col("_items"), self.rules).alias("_sum"))
        return (df.join(sums, df[text].eqNullSafe(sums["_text"]), "left")
                  .withColumn(out, finish_score(F.col("_sum"), F.col(text), self.rules))
                  .drop("_text", "_sum"))

    # ---------------------------------------------------- Python (UDF) form --

    def raw_sum_udf(self):
        """Vectorised UDF giving the rule-adjusted sum for each text.

        The lexicon travels as a broadcast variable and is read once per task.
        A text that cannot be scored gives 0.0 instead of failing the batch.
        """
        from moodstream.session import ship_with_udfs
        if self.lexicon_dict is None:
            raise ValueError("lexicon too large to broadcast")
        if self._raw_sum is not None:  # one broadcast serves all micro-batches
            return self._raw_sum
        ship_with_udfs("moodstream.functions.text", "moodstream.operators.scoring")
        shared = self.lexicon.sparkSession.sparkContext.broadcast((self.lexicon_dict, self.modifier_dict, asdict(self.rules)))

        @F.pandas_udf("double")
        def raw_sum(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon, modifiers, rule_values = shared.value
            words, rules = WordItems(lexicon, modifiers), ValenceRules(**rule_values)
            for texts in batches:
                yield pd.Series([_safe_sum(t, words, rules) for t in texts], dtype="float64")
        self._raw_sum = raw_sum
        return raw_sum

    def udf_column(self, text: Column) -> Column:
        return finish_score(self.raw_sum_udf()(text), text, self.rules)


# Items kept by one task, about 40 MB.
MAX_KNOWN_PIECES = 200_000


class WordItems(dict):
    """Modifier kind, base valence and upper case of each piece of text between white space, worked out once.

    Pieces that are no tokens have None.
    """

    def __init__(self, lexicon: dict, modifiers: dict):
        super().__init__()
        self.lexicon, self.modifiers = lexicon, modifiers

    def __missing__(self, piece: str) -> tuple | None:
        if len(self) >= MAX_KNOWN_PIECES:
            self.clear()
        token = py_token(piece)
        self[piece] = item = None if token is None else self._item(token)
        return item

    def _item(self, token: str) -> tuple:
        low = token.lower()
        kind = self.modifiers.get(low)
        if kind is None and low.endswith("n't"):
            kind = "negator"
        valence = 0.0 if kind is not None else float(self.lexicon.get(low, 0.0))
        return kind, valence, token.upper() == token and low != token


def _safe_sum(text, words: WordItems, rules: ValenceRules) -> float:
    try:
        if text is None or (isinstance(text, float) and math.isnan(text)):
            return 0.0
        return _sum_text(str(text), words, rules)
    except Exception:
        return 0.0


def _sign(v: float) -> float:
    return 1.0 if v > 0 else (-1.0 if v < 0 else 0.0)


def py_raw_sum(text: str, lexicon: dict, modifiers: dict, rules: ValenceRules = DEFAULT_RULES) -> float:
    """Python twin of :func:`sum_items` over the tokens of one text."""
    return _sum_text(text, WordItems(lexicon, modifiers), rules)


def _sum_text(text: str, words: WordItems, rules: ValenceRules) -> float:
    items = [x for x in map(words.__getitem__, py_pieces(text)) if x]
    valued = [(i, x) for i, x in enumerate(items) if x[1]]
    if not valued:
        return 0.0
    kinds = [x[0] for x in items]
    modified = any(kinds)
    contrast_at = kinds.index("contrast") if modified and "contrast" in kinds else None
    caps_differ = any([x[2] for _, x in valued]) and not all([x[2] for x in items])
    total = 0.0
    for i, (_, v, upper) in valued:
        if caps_differ and upper:
            v += _sign(v) * rules.caps_boost
        if modified:
            for d, scale in enumerate(rules.distance_scales[:i], 1):
                kind = kinds[i - d]
                if kind == "negator":
                    v *= rules.negation
                elif kind == "up":
                    v += _sign(v) * rules.degree_step * scale
                elif kind == "down":
                    v -= _sign(v) * rules.degree_step * scale
        if contrast_at is not None:  # the contrast word itself has no valence
            v *= rules.before_contrast if i < contrast_at else rules.after_contrast
        total += v
    return total
