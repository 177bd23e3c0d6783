"""Personal data in texts, by weak supervision.

Strict patterns find addresses and numbers that are certain.  A wider pattern
finds candidates that may be personal or not: spelled-out addresses, long
numbers, and strings of letters and digits.  Some of those are phone numbers and
credentials, others are dates, book numbers, file hashes and names of files.  No
labelled spans are needed to tell which: three labelers vote on every
candidate - its form, a gazetteer of beginnings and endings, and the words before
it - expectation-maximisation estimates how far each labeler can be trusted, and
a classifier trained on the resulting probabilities decides.

Everything that touches texts is a native column expression.  The driver sees
only how often each combination of votes and features occurs, of which there
are a few thousand at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.materialize import written_table

KINDS = ("email", "ip", "card", "phone", "secret")

# Possessive, and begun only where a run begins or the last match ended, so that no text takes more than one pass.
_LOCAL = r"A-Za-z0-9._%+-"
_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Other candidates: spelled-out addresses, phone numbers without a country code, long mixed strings and long numbers.
SPELLED_ADDRESS = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9.-]++(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]++)*+"
LOCAL_NUMBER = r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
MIXED_STRING = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+"
LONG_NUMBER = r"(?<![A-Za-z0-9_.+/-])[0-9](?:[.-]?[0-9]){6,}+(?![A-Za-z0-9_/])"
CANDIDATE = f"{SPELLED_ADDRESS}|{LOCAL_NUMBER}|{MIXED_STRING}|{LONG_NUMBER}"

# Forms of strings that are no credentials, and of numbers that nobody is called by.
READABLE = r"[A-Za-z]{4,}[_/-]|[_/-][A-Za-z]{4,}|^[A-Za-z]{4,}[0-9]+$"
FILE_HASH = r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
DATE = r"^(?:19|20)[0-9]{2}([.-]?)[01][0-9]\1[0-3][0-9]"
PHONE_DIGITS = 11

# The gazetteer: endings of addresses (any two letters are a country's), beginnings of keys, and of book numbers and file names.
DOMAIN_ENDINGS = ("[a-z]{2}", "com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "mobi", "app", "dev", "shop", "online", "site", "cloud")
KEY_PREFIXES = ("akia", "asia", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_", "pk_", "rk_", "xox[abprs]-", "eyj", "aiza", "ya29", "npm_", "hf_", "dop_v1_", "shpat_")
OTHER_PREFIXES = ("978", "979", "isbn", "issn", "img[_-]", "dsc[_-]?", "fig", "rev", "ver", "rfc", "iso", "sha[0-9]", "chapter", "page")

# Words that stand before personal data, and before other numbers and strings; one of the small words may follow them.
CUES = (
    "mail", "contact", "call", "phone", "tel", "fax", "mobile", "cell", "whatsapp", "reach", "text", "card", "visa", "account", "iban", "ssn", "passport",
    "password", "passwd", "pwd", "token", "secret", "key", "credential", "auth", "bearer", "login",
)
OTHER_CUES = (
    "version", "release", "build", "license", "chapter", "page", "figure", "table", "isbn", "issn", "doi", "issue", "section", "http", "https", "www", "commit",
    "hash", "checksum", "md5", "sha", "digest", "revision", "order", "invoice", "ticket", "tracking", "serial", "model", "part", "item", "article", "patent",
    "case", "file", "image", "dated", "date", "on", "since", "until",
)
SMALL_WORDS = ("no", "nr", "number", "id", "is", "at", "me", "us", "to", "name")
CONTEXT_CHARS = 20
BLOCK = 200
SPAN = "struct<start:int,end:int,found:string>"
LABELERS = ("form", "listed", "context")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _place(so_far: Column, pair: Column) -> Column:
    start = so_far["at"] + F.length(pair["between"])
    end = start + F.length(pair["found"])
    span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
    return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))


def _place_block(so_far: Column, block: Column) -> Column:
    begin = F.struct(so_far["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    placed = F.aggregate(block, begin, _place)
    return _bound(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(so_far["blocks"], F.array(p["spans"])).alias("blocks")))


def _placed(pairs: Column) -> Column:
    """Spans from pairs of a match and the text before it.  Appending copies an array, so long lists are built in blocks."""
    starts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: F.slice(pairs, start, BLOCK))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    return F.aggregate(blocks, begin, _place_block, lambda done: F.flatten(done["blocks"]))


def located(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, found>>`` of a pattern's matches from left to right, in characters."""
    none = F.array().cast(f"array<{SPAN}>")

    def place(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        return F.when(F.size(found) > 0, _bound(F.arrays_zip(between.alias("between"), found.alias("found")), _placed)).otherwise(none)

    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _valid(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": span["found"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _of_kind(number: int, span: Column) -> Column:
    return F.struct(F.lit(number).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["found"].alias("found"))


def certain_spans(text: Column) -> Column:
    """Matches of the strict patterns that pass their kind's checks, as ``array<struct<kind, start, end, found>>``."""
    # Most texts lack the character that a kind can't do without.
    needed = {"email": text.contains("@"), "ip": text.rlike("[0-9][.][0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    parts = []
    for number, kind in enumerate(KINDS[:4]):
        spans = F.filter(located(text, PATTERNS[kind]), partial(_valid, kind))
        spans = F.transform(spans, partial(_of_kind, number))
        parts.append(F.when(needed[kind], spans).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int,found:string>>")))
    return F.concat(*parts)


def _any_of(words: tuple[str, ...]) -> str:
    return "(?i)(?:" + "|".join(words) + ")"


def _after(words: tuple[str, ...]) -> str:
    return rf"{_any_of(words)}[0-9]*s?[^A-Za-z]*(?:\b{_any_of(SMALL_WORDS)}\b[^A-Za-z]*)?$"


def _candidate(text: Column, span: Column) -> Column:
    """A span with the labelers' votes (1: personal, 0: not, -1: no opinion) and features for the classifier."""
    found = span["found"]
    kind = F.when(found.rlike(r"[\[(]at[\])]"), 0).when(found.rlike("[A-Za-z]"), 4).otherwise(3)
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    changes = F.size(F.regexp_extract_all(found, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"), F.lit(0)))
    key_like = F.when(found.rlike(FILE_HASH), -1).when(found.rlike(READABLE) | (digits < 3) | (changes < 2), 0).otherwise(1)
    phone_like = F.when(found.rlike("^" + LOCAL_NUMBER), 1).when(found.rlike(DATE) | (digits > PHONE_DIGITS), 0).otherwise(-1)
    form = F.when(kind == 4, key_like).when(kind == 3, phone_like).otherwise(F.when(found.rlike(r"[.]|[\[(]dot"), 1).otherwise(0))
    ending = F.when(found.rlike(rf"[.\])] ?{_any_of(DOMAIN_ENDINGS)}$"), 1).otherwise(0)
    listed = F.when(kind == 0, ending).when(found.rlike("^" + _any_of(KEY_PREFIXES)), 1).when(found.rlike("^" + _any_of(OTHER_PREFIXES)), 0).otherwise(-1)
    context = F.when(before.rlike(r"(?<![A-Za-z])" + _after(OTHER_CUES)), 0).when(before.rlike(_after(CUES)), 1).otherwise(-1)
    return F.struct(
        kind.cast("int").alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        form.cast("int").alias("form"), listed.cast("int").alias("listed"), context.cast("int").alias("context"),
        F.least(F.length(found) / 8, F.lit(4)).cast("int").alias("length"),
        (4 * digits / F.length(found)).cast("int").alias("digits"),
        F.least(changes, F.lit(4)).cast("int").alias("changes"),
        before.rlike("[=:\"']\\s*$").cast("int").alias("assigned"),
    )


def reliabilities(counts: dict[tuple[int, ...], float], tolerance: float = 1e-9) -> tuple[dict[tuple[int, ...], float], list[tuple[float, float]]]:
    """Expectation-maximisation over combinations of votes and how often each occurs.

    Returns each combination's probability of being personal data, and for each
    labeler how often it votes yes on personal data and on other text.  Ends when
    no probability changes by more than ``tolerance``.
    """
    labelers = len(next(iter(counts), ()))
    share, rates = 0.5, [(0.8, 0.2)] * labelers
    belief, change = dict.fromkeys(counts, 0.0), 1.0
    while counts and change > tolerance:
        earlier = dict(belief)
        for votes in counts:
            yes, no = math.log(share), math.log(1 - share)
            for vote, (hit, false) in zip(votes, rates):
                if vote >= 0:
                    yes += math.log(hit if vote else 1 - hit)
                    no += math.log(false if vote else 1 - false)
            belief[votes] = 1 / (1 + math.exp(max(-50.0, min(50.0, no - yes))))
        total = sum(counts.values())
        share = (sum(belief[v] * n for v, n in counts.items()) + 1) / (total + 2)
        rates = []
        for i in range(labelers):
            # One imagined vote of each kind, in line with the starting rates, keeps all rates between 0 and 1.
            sums = [[0.8, 1.0], [0.2, 1.0]]
            for votes, n in counts.items():
                if votes[i] >= 0:
                    for side, weight in enumerate((belief[votes], 1 - belief[votes])):
                        sums[side][0] += weight * n * votes[i]
                        sums[side][1] += weight * n
            rates.append((sums[0][0] / sums[0][1], sums[1][0] / sums[1][1]))
        change = max(abs(belief[v] - earlier[v]) for v in counts)
    return belief, rates


FEATURES = ("kind", "length", "digits", "changes", "assigned", *LABELERS)


def fit_classifier(rows: list[tuple[dict[str, int], float, float]], penalty: float = 0.1, tolerance: float = 1e-8) -> dict[tuple[str, int], float]:
    """Logistic regression on the features' values, from ``(features, probability, weight)`` rows.

    Newton steps, halved where they overshoot, until none changes the penalised loss by more than ``tolerance`` of it.
    """
    names = sorted({f for features, _, _ in rows for f in features.items()})
    place = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, (features, _, _) in enumerate(rows):
        x[i, [place[f] for f in features.items()]] = 1
    target, n = (np.array([r[k] for r in rows], float) for k in (1, 2))

    def loss(weights: np.ndarray) -> float:
        score = x @ weights
        return float(n @ (np.logaddexp(0, score) - target * score) + penalty / 2 * weights @ weights)

    weights = np.zeros(len(names))
    now, before = loss(weights), math.inf
    while before - now > tolerance * now:
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (chance - target)) + penalty * weights
        curve = (x * (n * chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(len(names))
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > now and np.abs(step).max() > 1e-12:
            step /= 2
        before, weights = now, weights - step
        now = min(before, loss(weights))
    return dict(zip(names, weights.tolist()))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row, with ``spans`` an ``array<struct<kind, start, end, certain>>``.

    ``kind`` is a place in :data:`KINDS`, spans are sorted by kind and start,
    count characters and exclude their end.  Spans of the strict patterns are
    certain and always stay.  Null texts count as empty; repeated rows and null
    identifiers come through as they are.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("sure", certain_spans(F.col("text")))
    more = F.when(F.col("text").rlike(r"[0-9]|[\[(]at[\])]"), located(F.col("text"), CANDIDATE))
    rows = rows.withColumn("more", F.coalesce(more, F.array().cast(f"array<{SPAN}>")))
    apart = F.filter("more", lambda m: ~F.exists("sure", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    sure = F.transform("sure", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(True).alias("certain")))
    maybe = F.transform(apart, lambda s: _candidate(F.col("text"), s))
    marked = written_table(rows.select("doc_id", sure.alias("sure"), maybe.alias("maybe")), "personal-data")

    seen = marked.select(F.explode("maybe").alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in FEATURES]).agg(F.count("*").alias("n")).collect()
    votes: dict[tuple[int, ...], float] = {}
    for r in seen:
        key = tuple(r[c] for c in LABELERS)
        votes[key] = votes.get(key, 0) + r["n"]
    belief, _ = reliabilities(votes)
    weights = fit_classifier([({f: r[f] for f in FEATURES}, belief[tuple(r[c] for c in LABELERS)], r["n"]) for r in seen])

    def personal(span: Column) -> Column:
        score = F.lit(0.0)
        for name in FEATURES:
            value = F.lit(0.0)
            for (feature, at), weight in weights.items():
                if feature == name:
                    value = F.when(span[name] == at, F.lit(weight)).otherwise(value)
            score = score + value
        return score > 0

    added = F.transform(
        F.filter("maybe", personal), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("certain"))
    )
    return marked.select("doc_id", F.array_sort(F.concat("sure", added)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def span_summary(found: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``: certain spans counted and digested, and all spans as text."""
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_text(certain), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
