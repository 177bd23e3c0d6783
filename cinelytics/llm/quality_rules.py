"""Readable quality rules, learned from rated texts.

Every text is reduced to a few statistics, such as symbols for each word.  Rules
over them are learned by sequential covering: a rule grows condition by condition
on half of the rated texts while that leaves out more good ones than bad, loses the conditions that
the other half doesn't bear out, and takes the texts it rejects out of the search
for the next one.  The outcome is an ordered list of rules such as
``symbols_per_word >= 0.3 AND capital_share < 0.1``, applied as one Spark expression.

Texts are measured and rules are learned by Spark's own functions alone.  Each step
of learning is a count over all rated texts, of which a few hundred numbers return.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# What rules are made of, each with the distance between possible thresholds.
STATISTICS = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "exclamations_per_word": ("n_exclamations / n_words", 0.1),
    "capital_share": ("n_capitals / word_chars", 0.05),
    "digit_share": ("n_digits / word_chars", 0.05),
    "chars_per_word": ("word_chars / n_words", 1.0),
    "repeated_line_share": ("n_dup_lines / n_lines", 0.05),
    "repeated_word_share": ("n_repeat_words / n_words", 0.02),
}
HIGHEST_STEP = 50
MOST_CONDITIONS = 4
# How many bad texts a rule must reject for each good one that goes with them.
PRICE = 20
# How many bad texts a rule must reject in the half of the texts that it did not grow on.
SUPPORT = 3

Condition = tuple[str, str, int]


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...)`` for every row; null counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words inside a window of five that occurs twice or
    more, its first occurrence included.  Windows are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    rows = rows.select(
        "doc_id",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        _count(text, "!").alias("n_exclamations"),
        _count(text, string.ascii_uppercase).alias("n_capitals"),
        _count(text, string.digits).alias("n_digits"),
    )
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS)))
    rows = rows.withColumn("n_words", F.size("words").cast("long")).withColumn("windows", windows)
    # Only texts with a repeated window have theirs sorted, so that equal ones are neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda window, place: F.struct(window.alias("window"), place.alias("place"))))
    rows = rows.withColumn("sorted", F.when(repeats, placed)).drop("words", "windows")
    beside = lambda i: F.get(F.col("sorted"), i)["window"]
    repeated = F.filter("sorted", lambda x, i: x["window"].eqNullSafe(beside(i - 1)) | x["window"].eqNullSafe(beside(i + 1)))
    places = F.array_sort(F.transform(repeated, lambda x: x["place"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + WINDOW_WORDS - F.greatest(seen["end"], at)).alias("n"), (at + WINDOW_WORDS).alias("end")),
        lambda seen: seen["n"],
    )
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_exclamations", "n_capitals", "n_digits",
    )


def _step(statistic: str) -> Column:
    """How many thresholds a text reaches; none without words."""
    expression, distance = STATISTICS[statistic]
    part, whole = expression.split(" / ")
    # A hair more, so that a text right at a threshold reaches it in spite of rounding.
    steps = F.floor(F.try_divide(part, whole) / F.lit(distance) + F.lit(1e-9))
    return F.coalesce(F.least(steps, F.lit(HIGHEST_STEP)), F.lit(0)).cast("int")


def holds(rule: list[Condition], steps: dict[str, Column] | None = None) -> Column:
    """Whether a text meets all conditions of a rule."""
    met = F.lit(True)
    for statistic, comparison, step in rule:
        reached = (steps[statistic] if steps else _step(statistic)) >= step
        met = met & (reached if comparison == ">=" else ~reached)
    return met


def in_words(rule: list[Condition]) -> str:
    """The rule as a reader would write it."""
    return " AND ".join(f"{statistic} {comparison} {step * STATISTICS[statistic][1]:g}" for statistic, comparison, step in rule)


def _best_condition(rated: DataFrame) -> tuple[int, Condition] | None:
    """The condition worth most on the rows of ``rated``: bad texts that meet it, less ``PRICE`` for each good one."""
    worth = F.sum(F.col("bad") - PRICE * F.col("good"))
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("step")) for s in STATISTICS])).alias("at")
    worths: dict[str, dict[int, int]] = {s: {} for s in STATISTICS}
    for statistic, step, value in rated.select("bad", "good", each).groupBy("at.statistic", "at.step").agg(worth).collect():
        worths[statistic][step] = value
    found = []
    for statistic, steps in worths.items():
        for step in sorted(steps)[1:]:
            above = sum(value for at, value in steps.items() if at >= step)
            found += [(above, (statistic, ">=", step)), (sum(steps.values()) - above, (statistic, "<", step))]
    return max(found, default=None)


def _grown(rated: DataFrame) -> list[Condition]:
    """A rule whose every condition makes it worth more."""
    rule: list[Condition] = []
    columns = {s: F.col(s) for s in STATISTICS}
    worth = None
    while len(rule) < MOST_CONDITIONS:
        best = _best_condition(rated.where(holds(rule, columns)))
        if best is None or (worth is not None and best[0] <= worth):
            break
        worth, condition = best
        rule.append(condition)
    return rule


def _pruned(rule: list[Condition], rated: DataFrame) -> tuple[list[Condition], int, int]:
    """The beginning of a rule that is worth most on other texts, and the bad and good ones that it rejects there."""
    columns = {s: F.col(s) for s in STATISTICS}
    sums = [F.coalesce(F.sum(F.when(holds(rule[:n], columns), F.col(kind))), F.lit(0)) for n in range(1, len(rule) + 1) for kind in ("bad", "good")]
    found = rated.agg(*sums).first()
    counts = [(found[2 * n], found[2 * n + 1]) for n in range(len(rule))]
    # Of equally good beginnings, the shortest.
    best = max(range(len(rule)), key=lambda n: (counts[n][0] - PRICE * counts[n][1], -n))
    return rule[: best + 1], *counts[best]


def learn_rules(statistics: DataFrame, ratings: DataFrame) -> list[list[Condition]]:
    """Rules that reject bad texts, in the order found.

    ``statistics`` is the result of :func:`text_statistics`; ``ratings`` holds
    ``(doc_id, good)``, rows with a null in either are left out.  The halves are
    told apart by a hash of the identifier, so the same texts give the same rules
    however they are stored.  Learning ends with the first rule that the other
    half does not bear out; without good and bad texts there are no rules.
    """
    known = ratings.select("doc_id", F.col("good").cast("boolean").alias("is_good")).where("doc_id is not null and is_good is not null")
    steps = statistics.select("doc_id", *[_step(s).alias(s) for s in STATISTICS])
    rated = skew_join(steps, known, "doc_id").groupBy((F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("growing"), *STATISTICS)
    rated = written_table(rated.agg(F.count_if(~F.col("is_good")).alias("bad"), F.count_if("is_good").alias("good")), "rated-statistics")
    rules: list[list[Condition]] = []
    while True:
        rule = _grown(rated.where("growing"))
        if not rule:
            return rules
        rule, bad, good = _pruned(rule, rated.where("not growing"))
        if bad < SUPPORT or bad <= PRICE * good:
            return rules
        rules.append(rule)
        rated = rated.where(~holds(rule, {s: F.col(s) for s in STATISTICS}))


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a text, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(holds(rule), number).otherwise(found)
    return found


def judged_documents(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, rule, kept)`` for every row.

    Texts of fewer than ten words, or with more than a fifth of their words in
    repeated windows, fail whatever was learned, so rules are learned from the others.  ``rule`` numbers the learned rule
    that rejects a text, as in :func:`learn_rules`.  Null texts have no words;
    repeated rows are judged, and count in learning, as often as they occur.
    """
    measured = written_table(text_statistics(docs, id_col, text_col), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rules = learn_rules(measured.where(~failed), ratings)
    judged = measured.select("doc_id", *COUNTS, failed.alias("base_failed"), verdict(rules).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
