"""Text analytics over movie synopses.

* :func:`synopsis_term_frequency_by_genre` - the most frequent words of each genre.
* :func:`synopsis_copy_groups`             - movies grouped by near copies of one synopsis.

Near copies are found with a prefix filter, which misses none: each synopsis's
shingles are sorted by how many texts have them, the rarest first.  Two sets with
a Jaccard similarity of ``t`` share ``t`` of either set's shingles at least, so
they must have one in common among the first ``1 - t`` of each and one more.
Identical texts are collapsed to one document before, so a text copied many
times is not paired with itself; its copies only join its group at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import LETTER_OR_DIGIT_RUN, LETTER_RUN, shingles, tokens
from cinelytics.operators.aggregates import top_k
from cinelytics.operators.graph import connected_components
from cinelytics.operators.joins import skew_join, with_strategy
from cinelytics.operators.materialize import materialize, written_table

SHINGLE_TOKENS = 5


def synopsis_term_frequency_by_genre(movies: DataFrame, movie_genres: DataFrame, k: int = 20) -> DataFrame:
    """``(genre, rank, token, count, n_docs)``: each genre's ``k`` most frequent synopsis words.

    Documents are the distinct (movie, synopsis) pairs; tokens are letter
    runs, lower-cased.  Words are counted per document first, so a genre
    sees one row per (document, word).
    """
    docs = (
        movies.where(F.col("synopsis").isNotNull())
        .select("movie_id", "synopsis")
        .distinct()
        .select("movie_id", F.sha2("synopsis", 256).alias("doc"), F.explode(tokens(F.col("synopsis"), LETTER_RUN)).alias("token"))
    )
    per_doc = docs.groupBy("movie_id", "doc", "token").agg(F.count("*").alias("c"))
    members = movie_genres.select("movie_id", "genre").distinct()
    per_genre = per_doc.join(members, "movie_id").groupBy("genre", "token").agg(
        F.sum("c").alias("count"), F.count("*").alias("n_docs")
    )
    ranked = top_k(per_genre, "genre", [F.col("count").desc(), F.col("token").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "token", "count", "n_docs")


SYNOPSIS_TERM_FREQUENCY_BY_GENRE_SQL = """
WITH d AS (SELECT DISTINCT movie_id, synopsis FROM movies WHERE synopsis IS NOT NULL),
t AS (SELECT movie_id, synopsis, unnest(regexp_extract_all(lower(synopsis), '\\p{L}+')) AS token FROM d),
pd AS (SELECT movie_id, synopsis, token, count(*) AS c FROM t GROUP BY ALL),
g AS (SELECT pd.*, mg.genre FROM pd JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) mg ON mg.movie_id = pd.movie_id),
pg AS (SELECT genre, token, sum(c) AS cnt, count(*) AS nd FROM g GROUP BY genre, token),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY cnt DESC, token) AS rank FROM pg)
SELECT genre, CAST(rank AS INTEGER) AS rank, token, CAST(cnt AS BIGINT) AS count, CAST(nd AS BIGINT) AS n_docs
FROM r WHERE rank <= 20
"""


def _rarest_shingles(docs: DataFrame, threshold: float) -> DataFrame:
    """``(doc, size, shingle)``: of each document's shingles the rarest, as many as any similar document must share one of."""
    shingled = docs.select("doc", F.size("sh").alias("size"), F.explode("sh").alias("shingle"))
    counts = shingled.groupBy("shingle").agg(F.count("*").alias("n_docs"))
    ranked = skew_join(shingled, counts, "shingle", strategy="shuffle").groupBy("doc", "size").agg(F.sort_array(F.collect_list(F.struct("n_docs", "shingle"))).alias("ranked"))
    # The small term keeps a product like 7.000000000000001 from being rounded up.
    taken = F.col("size") - F.ceil(threshold * F.col("size") - 1e-9).cast("int") + 1
    rarest = ranked.select("doc", "size", F.explode(F.slice("ranked", F.lit(1), taken)).alias("r"))
    return rarest.where("r.n_docs > 1").select("doc", "size", "r.shingle")


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    """Jaccard similarity of two sets held as arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def synopsis_copy_groups(movies: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``(movie_id, group_id, n_movies)``: the near copies each movie's synopsis belongs to.

    Two synopses are linked when their sets of 5-token shingles have a Jaccard
    similarity of ``threshold`` or more, and a group is all that links reach;
    ``group_id`` is its smallest movie id.  Synopses that are null, empty or
    under five tokens are ignored; a movie's text is its smallest remaining
    synopsis.  Tokens are runs of letters or digits, lower-cased.
    No link is missed, and every one is checked exactly.
    """
    usable = (
        movies.where(F.col("synopsis").isNotNull())
        .select("movie_id", "synopsis")
        .distinct()
        .where(F.size(tokens(F.col("synopsis"), LETTER_OR_DIGIT_RUN)) >= SHINGLE_TOKENS)
    )
    texts = (
        usable.groupBy("movie_id")
        .agg(F.min("synopsis").alias("synopsis"))
        .withColumn("toks", tokens(F.col("synopsis"), LETTER_OR_DIGIT_RUN))
    )
    ids = texts.select("movie_id", F.sha2(F.array_join("toks", " "), 256).alias("doc"))
    docs = (
        texts.select(F.sha2(F.array_join("toks", " "), 256).alias("doc"), "toks")
        .dropDuplicates(["doc"])
        .select("doc", shingles(F.col("toks"), SHINGLE_TOKENS).alias("sh"))
    )
    docs = written_table(docs, "synopsis-shingles")
    rarest = written_table(_rarest_shingles(docs, threshold), "rarest-shingles")
    left, right = (rarest.select(F.col("doc").alias(f"doc_{x}"), F.col("size").alias(f"size_{x}"), "shingle") for x in "ab")
    alike = (F.col("doc_a") < F.col("doc_b")) & (F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9)
    candidates = left.join(with_strategy(right, "shuffle"), "shingle").where(alike).select("doc_a", "doc_b").distinct()
    sets_a, sets_b = (with_strategy(docs.select(F.col("doc").alias(f"doc_{x}"), F.col("sh").alias(f"sh_{x}")), "shuffle") for x in "ab")
    scored = (
        candidates.join(sets_a, "doc_a")
        .join(sets_b, "doc_b")
        .select("doc_a", "doc_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    linked = connected_components(scored, "doc_a", "doc_b").withColumnRenamed("node", "doc")
    members = skew_join(ids, linked, "doc", how="left").select("movie_id", F.coalesce("component", "doc").alias("component"))
    members = materialize(members)
    groups = members.groupBy("component").agg(F.min("movie_id").alias("group_id"), F.count("*").alias("n_movies"))
    return skew_join(members, groups, "component").select("movie_id", "group_id", "n_movies")
