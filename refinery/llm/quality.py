"""Quality rules whose cutoffs are chosen on labelled documents so that few good ones are lost.

Each rule compares a measure of the text with a cutoff. For every stratum and
rule, the strictest cutoff is taken for which an exact binomial test shows, on
the labelled good documents of the stratum, that at most ``MAX_FALSE_REJECTION``
of good documents are rejected. The cutoffs of a rule are tested in order from
the loosest, up to the first that fails, so only strata and rules share the error
probability (Bonferroni): with probability ``1 - ERROR`` every chosen cutoff keeps
its promise.

Strata whose labels could not prove any cutoff are tested together and the promise
holds for them as a whole; if even they have too few, all strata are taken. No
stratum gets a cutoff that rejects too many of its own labelled good documents.
Where the labels still don't show that a cutoff is safe, the rule rejects nothing.

Everything is built from DataFrame functions. The text is read in place and
never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.rows import free_names, stored
from refinery.operators.joins import join_per_group

WHITESPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_FALSE_REJECTION = 0.01
ERROR = 0.05
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)

# Rule name -> share compared with the cutoff, from the measures of a text.
RULES = {
    "symbols": lambda m: m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)),
    "exclamations": lambda m: m["n_exclamations"] / F.greatest(m["n_words"], F.lit(1)),
    "capitals": lambda m: m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
    "repeated_words": lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)),
    "duplicate_lines": lambda m: m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given as hashes in text order) that occur twice or more."""
    def starts(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["hash"] == x["hash"]) | (F.get(ordered, i + 1)["hash"] == x["hash"])
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    nothing = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        _let(ordered, starts), nothing,
        lambda a, at: F.struct(at.alias("last"), (a["words"] + F.least(F.lit(WINDOW_WORDS), at - a["last"])).alias("words")),
    )["words"]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0).cast("long"))


def with_measures(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add the struct column ``name`` with the measures of each whole text; a null text counts as empty."""
    body, words, hashes, windows, lines = free_names(docs, "_body", "_words", "_hashes", "_windows", "_lines")
    without = lambda chars: F.length(body) - F.length(F.regexp_replace(body, chars, ""))
    n = F.size(hashes)
    return (
        docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
        .withColumn(words, F.array_remove(F.split(body, WHITESPACE + "+", -1), ""))
        .withColumn(lines, F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(windows, F.when(n >= WINDOW_WORDS, F.transform(
            F.sequence(F.lit(0), n - WINDOW_WORDS),
            lambda i: F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(WINDOW_WORDS)]),
        )).otherwise(F.array().cast("array<bigint>")))
        .select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
            without("!").cast("long").alias("n_exclamations"),
            without(r"\p{Lu}").cast("long").alias("n_capitals"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col(windows)).alias("n_repeat_words"),
        ).alias(name))
    )


def base_failed(m: Column) -> Column:
    """True for texts that no cutoff may save: too few words, or too many of them repeated."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _at_most(rejected: Column, good: Column, rate: float) -> Column:
    """P(X <= rejected) for X binomial(good, rate), summed in logarithms."""
    odds = math.log(rate / (1 - rate))
    first = good * F.lit(math.log1p(-rate))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((good - k + 1) / k) + F.lit(odds)
        return _let(term, lambda t: F.struct(
            t.alias("term"), (F.greatest(t, state["sum"]) + F.log1p(F.exp(-F.abs(t - state["sum"])))).alias("sum")))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(terms, F.struct(first.alias("term"), first.alias("sum")), add)["sum"])


def choose_cutoffs(labelled: DataFrame, strata: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error: float = ERROR) -> DataFrame:
    """Per stratum of ``strata``, a struct of one cutoff per rule; null where no cutoff is proven safe.

    A stratum with enough good labelled documents has a bound of its own. Smaller ones
    share a bound that holds for all of them together, and skip cutoffs that reject too
    many of their own good documents. A stratum without good labelled documents gets no
    cutoffs: nothing is known about what is normal there.

    ``labelled`` has the columns stratum, measures and quality (1: good).
    """
    def needed(groups: Column) -> Column:
        """Good documents that prove a cutoff which rejects none of them."""
        return F.log(groups * len(RULES) / error) / -math.log1p(-max_false_rejection)

    good = labelled.where((F.col("quality") == 1) & ~base_failed(F.col("measures")))
    rejected = F.array(*[F.count_if(share(F.col("measures")) >= c) for share in RULES.values() for c in CUTOFFS])
    largest, whole = Window.orderBy(F.desc("good"), "stratum"), Window.partitionBy()  # one row per stratum
    counts = stored(
        good.groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), rejected.alias("rejected"))
        .withColumn("alone", F.col("good") >= needed(F.row_number().over(largest) + 1))
        .withColumn("groups", F.count_if("alone").over(whole) + 1)
        .withColumn("others", F.coalesce(F.sum(F.when(~F.col("alone"), F.col("good"))).over(whole), F.lit(0)))
    )
    common = F.lit("")  # no stratum has this key
    shows = F.array_compact(F.array(
        F.when(F.col("alone"), F.col("stratum")), F.when(~F.col("alone") | (F.col("others") < needed(F.col("groups"))), common)))
    tested = (
        counts.select(F.explode(shows).alias("group"), "groups", "good", "rejected")
        .select("group", "groups", "good", F.posexplode("rejected").alias("i", "rejected"))
        .groupBy("group", "i").agg(F.max("groups").alias("groups"), F.sum("good").alias("good"), F.sum("rejected").alias("rejected"))
    )
    # A stricter cutoff never rejects fewer, so all looser ones than a safe one are safe too.
    safe = tested.where(F.when(
        F.col("rejected") < max_false_rejection * F.col("good"),
        _at_most(F.col("rejected"), F.col("good"), max_false_rejection) <= error / (F.col("groups") * len(RULES)),
    )).select("group", "i")
    own = strata.join(counts, "stratum").withColumn("group", F.when(F.col("alone"), F.col("stratum")).otherwise(common))
    spared = F.coalesce(F.get("rejected", F.col("i")) <= max_false_rejection * F.col("good"), F.lit(True))
    cutoff = F.get(F.array(*map(F.lit, CUTOFFS)), F.col("i") % len(CUTOFFS))
    strictest = [F.min(F.when(F.floor(F.col("i") / len(CUTOFFS)) == n, cutoff)).alias(rule) for n, rule in enumerate(RULES)]
    return own.join(safe, "group").where(spared).groupBy("stratum").agg(F.struct(*strictest).alias("cutoffs"))


def verdict(m: Column, cutoffs: Column) -> Column:
    """True when the text passes the base rules and every cutoff of its stratum."""
    too_much = [F.coalesce(share(m) >= cutoffs[rule], F.lit(False)) for rule, share in RULES.items()]
    rejected = base_failed(m)
    for over in too_much:
        rejected = rejected | over
    return ~rejected


def _stratum(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def _labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return measured.join(marks, "doc_id").select("stratum", "measures", "quality")


def _cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    return choose_cutoffs(_labelled(measured, labels), measured.select("stratum").distinct())


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: doc_id, its measures, base_failed and kept.

    A null or empty text has no words and fails. Rows with a null stratum form a
    stratum of their own; repeated rows are judged alike. Without usable labels
    only the base rules reject. An empty table gives an empty result, and other
    columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", "text", _stratum(stratum).alias("stratum"))
    measured = stored(with_measures(rows, "measures").drop("text"))
    cutoffs = _cutoffs(measured, labels)
    m = F.col("measures")
    return join_per_group(measured, cutoffs, "stratum", "left").select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"), verdict(m, F.col("cutoffs")).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns and in place: texts are measured again, not shuffled."""
    rows = docs.select("doc_id", "text", _stratum(stratum).alias("stratum"))
    cutoffs = _cutoffs(stored(with_measures(rows, "measures").drop("text")), labels)
    name, part, limits = free_names(docs, "_measures", "_stratum", "_cutoffs")
    measured = with_measures(docs, name).withColumn(part, _stratum(stratum))
    limited = cutoffs.select(F.col("stratum").alias(part), F.col("cutoffs").alias(limits))
    # One value per row that passes: a plain filter would be pushed below the measures and repeat them per rule.
    passing = F.explode(F.filter(F.array(name), lambda m: verdict(m, F.col(limits))))
    return (
        join_per_group(measured, limited, part, "left").select(*[F.col(f"`{c}`") for c in docs.columns], passing.alias(name))
        .drop(name)
    )
