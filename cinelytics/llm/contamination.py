"""Benchmark passages in a corpus, by a prefix-filtered set join.

A benchmark item counts as leaked where a window of its words occurs in a
document.  A window can occur only where each of its shingles does, so it is
enough to look for one: its rarest in the corpus.  Where that shingle is found,
its place in the window says where the window would begin; the window must fit
into the document there, and its words are compared one by one.
"""

from __future__ import annotations

import functools
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.materialize import written_table

# ASCII other than letters and digits separates words, everything beyond ASCII belongs to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3
# Shingles looked for in one pass over the corpus: 500,000 take about 16 MB on each executor.
SHINGLES_AT_ONCE = 500_000


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _shingle(of: Column, start: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(of, start + i) for i in range(size)])


def benchmark_windows(benchmark: DataFrame, window_words: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, passage)`` for each window of each item, its words joined by spaces.

    An item with fewer words is one window, one without words has none.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    items = items.select("item_id", "w", F.explode(starts).alias("start"))
    return items.select("item_id", F.array_join(F.slice("w", F.col("start"), window_words), " ").alias("passage")).distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """``(passage, size, offset, shingle)`` for each shingle of each distinct window."""
    distinct = windows.select("passage").distinct().withColumn("w", F.split("passage", " "))
    distinct = distinct.withColumn("size", F.least(F.size("w"), F.lit(SHINGLE_WORDS)))
    placed = distinct.select("passage", "w", "size", F.explode(F.sequence(F.lit(0), F.size("w") - F.col("size"))).alias("offset"))
    of_size = [F.when(F.col("size") == k, _shingle(F.col("w"), F.col("offset"), k)) for k in range(1, SHINGLE_WORDS + 1)]
    return placed.select("passage", "size", "offset", F.coalesce(*of_size).alias("shingle"))


def _found(texts: DataFrame, wanted: DataFrame, sizes: list[int]) -> DataFrame:
    """Rows of ``texts`` with ``place`` and ``shingle`` wherever a wanted shingle occurs.

    The wanted shingles go to every executor, in blocks of a fixed size with a
    pass over the texts for each, so the texts are never shuffled.
    """
    blocks = max(1, math.ceil(wanted.count() / SHINGLES_AT_ONCE))
    placed = texts.select("*", F.posexplode("w").alias("place", "word"))
    at_place = [_shingle(F.col("w"), F.col("place"), k) for k in sizes]
    placed = placed.withColumn("shingle", at_place[0] if len(sizes) == 1 else F.explode(F.array(*at_place)))
    parts = []
    for block in range(blocks):
        part = wanted.where(F.pmod("shingle", F.lit(blocks)) == block)
        parts.append(placed.join(F.broadcast(part), "shingle"))
    return functools.reduce(DataFrame.unionByName, parts)


def find_passages(docs: DataFrame, windows: DataFrame, window_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, start, passage)`` for each occurrence of a window in a document."""
    shingles = written_table(_window_shingles(windows), "benchmark-shingles")
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect()) or [SHINGLE_WORDS]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), words(F.col(text_col)).alias("w"))

    counts = _found(texts.select("w"), shingles.select("shingle").distinct(), sizes).groupBy("shingle").agg(F.count("*").alias("n"))
    # A window with a shingle that no document has can't occur, so it needs no search.
    ranked = shingles.join(counts, "shingle", "left").groupBy("passage").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    )
    rarest = written_table(ranked.where("rarest.n > 0").select("passage", "rarest.shingle", "rarest.offset"), "rarest-shingles")

    reach = window_words - 1
    found = _found(texts, rarest.select("shingle").distinct(), sizes).select(
        "doc_id", "text_key", "shingle", "place", F.size("w").alias("n_words"),
        F.greatest(F.col("place") - reach, F.lit(0)).alias("from"),
        F.slice("w", F.greatest(F.col("place") - reach, F.lit(0)) + 1, 2 * window_words).alias("around"),
    )
    found = found.join(rarest, "shingle").withColumn("start", F.col("place") - F.col("offset"))
    length = F.size(F.split("passage", " "))
    fits = (F.col("start") >= 0) & (F.col("start") + length <= F.col("n_words"))
    # slice() takes no position before the first, which only windows that don't fit would ask for.
    there = F.array_join(F.slice("around", F.greatest(F.col("start") - F.col("from"), F.lit(0)) + 1, length), " ")
    return found.where(fits & (there == F.col("passage"))).select("doc_id", "text_key", "start", "passage")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, n_items, items_sha256, contaminated)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window, ``n_items``
    the items whose windows occur; the digest is of those items' identifiers,
    sorted as text and joined by commas.  Null texts have no words.  Repeated
    rows each get the same answer, items with a null identifier aren't counted
    among the items.
    """
    windows = written_table(benchmark_windows(benchmark, window_words), "benchmark-windows")
    found = written_table(find_passages(docs, windows, window_words, id_col, text_col).distinct(), "found-passages")
    document = ["doc_id", "text_key"]
    covered = F.explode(F.sequence("start", F.col("start") + F.size(F.split("passage", " ")) - 1))
    hits = found.select(*document, covered.alias("place")).distinct().groupBy(*document).agg(F.count("*").alias("n_hit"))
    items = found.select(*document, "passage").distinct().join(windows, "passage").groupBy(*document)
    items = items.agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.size(words(F.col(text_col))).cast("long").alias("n_words")
    )
    for part, name in ((hits, "hits"), (items, "items")):
        same = F.col("doc_id").eqNullSafe(F.col(f"{name}_id")) & (F.col("text_key") == F.col(f"{name}_key"))
        rows = rows.join(part.withColumnsRenamed({"doc_id": f"{name}_id", "text_key": f"{name}_key"}), same, "left")
    found_items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(found_items).cast("long").alias("n_items"), F.sha2(F.array_join(found_items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows in which a window of a benchmark item occurs."""
    windows = written_table(benchmark_windows(benchmark, window_words), "benchmark-windows")
    found = written_table(
        find_passages(docs, windows, window_words, id_col, text_col).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct(),
        "contaminated",
    )
    # Told apart by alias, since documents may have columns of the same names.
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("found.hit_id")) & (F.xxhash64(f"docs.{text_col}") == F.col("found.hit_key"))
    return docs.alias("docs").join(found.alias("found"), same, "left_anti")
