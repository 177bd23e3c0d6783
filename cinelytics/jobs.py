"""One entry point per job: ``job(spark, data_dir)`` loads the tables it needs
from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns the result
DataFrame without running it.  Jobs that write tables put them in a fresh
folder below the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.plans import (
    activity,
    approximate,
    backtest,
    baskets,
    data_quality,
    deliveries,
    delivery_load,
    events,
    exports,
    file_joins,
    models,
    public_release,
    rating_graph,
    rating_insights,
    record_linkage,
    reports,
    returning_raters,
    search,
    synopsis_text,
    time_series,
    vector_search,
)
from cinelytics.operators.materialize import written_table
from cinelytics.sources.movie_records import clean_movie_records
from cinelytics.sources.storage import new_run_dir
from cinelytics.sources.tables import Tables, scan_parquet
from cinelytics.streaming import events_stream, ratings_stream


def most_profitable_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_insights.most_profitable_by_year(Tables(spark, data_dir).movies)


def high_rater_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_insights.high_rater_share(Tables(spark, data_dir).ratings)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rating_insights.genre_rating_summary(t.movie_genres, t.ratings)


def synopsis_length_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rating_insights.synopsis_length_by_period(t.movies, t.movie_genres)


def top_rater_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rating_insights.top_rater_by_genre(t.movies, t.movie_genres, t.ratings)


# Raw delimited files and fact-to-dimension joins.


def broadcast_file_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return file_joins.broadcast_file_join(spark, t.path("genre_lines"), 0, t.path("movie_lines"), 0)


def repartition_file_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return file_joins.repartition_file_join(spark, t.path("movie_lines"), 0, t.path("genre_lines"), 0)


def limited_genre_ratings_join(spark: SparkSession, data_dir: str, strategy: str = "auto") -> DataFrame:
    t = Tables(spark, data_dir)
    return file_joins.limited_genre_ratings_join(t.movie_genres, t.ratings, 100, strategy)


def genres_ratings_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return file_joins.genres_ratings_join(t.movie_genres, t.ratings)


def enrich_ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "enrich_ratings_with_movies")
    file_joins.enrich_ratings_with_movies(t.ratings, t.movies).write.parquet(out)
    return spark.read.parquet(out)


def split_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from cinelytics.sources.delimited import split_delimited_lines as split_lines

    return split_lines(Tables(spark, data_dir).genre_lines)


# Delivered movie records.


def convert_movies_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_run_dir(spark, "convert_movies_csv_to_parquet") + "/movies.parquet"
    return deliveries.convert_movies_csv_to_parquet(spark, Tables(spark, data_dir).movie_lines, target)


def quarantine_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "quarantine_movie_records")
    return deliveries.write_quarantine(spark, Tables(spark, data_dir).movie_lines, folder)


def upsert_movies_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = new_run_dir(spark, "upsert_movies_from_deliveries") + "/movies"
    return deliveries.upsert_movies(spark, root, t.movie_lines, base=t.movies)


def delivery_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return deliveries.delivery_change_preview(t.movies, clean_movie_records(t.movie_lines))


def load_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    folder = new_run_dir(spark, "load_all_deliveries")
    return delivery_load.load_all_deliveries(t.movies, t.movie_lines, t.genre_lines, scan_parquet(spark, t.path("rating_lines")), folder)


def link_delivered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return record_linkage.link_delivered_movies(t.movies, clean_movie_records(t.movie_lines))


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_movie_records(Tables(spark, data_dir).movie_lines)
    path = new_run_dir(spark, "movie_version_history") + "/history"
    return deliveries.write_version_history(spark, clean, path).select(*deliveries.VERSION_COLUMNS)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "infer_csv_schema") + "/movie_records.csv"
    return deliveries.infer_csv_schema(spark, Tables(spark, data_dir).movie_lines, folder)


# Exports.


def csv_parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "csv_parquet_round_trip") + "/movies.csv"
    return exports.csv_parquet_round_trip(spark, Tables(spark, data_dir).movies, folder)


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "export_json_lines") + "/movies.jsonl"
    return exports.export_json_lines(spark, Tables(spark, data_dir).movies, folder)


def partitioned_ratings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "partitioned_ratings_export") + "/ratings"
    return exports.partitioned_ratings_export(spark, Tables(spark, data_dir).ratings, folder)


# Data quality.


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    folder = new_run_dir(spark, "validate_ratings")
    return data_quality.write_validated_ratings(spark, data_quality.validate_ratings(t.ratings, t.movies), folder)


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.dedupe_ratings(Tables(spark, data_dir).ratings)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.latest_rating_per_pair(Tables(spark, data_dir).ratings)


def dedupe_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.dedupe_movies(Tables(spark, data_dir).movies)


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return data_quality.unrated_movies(t.movies, t.ratings)


def orphan_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return data_quality.orphan_ratings_report(t.movies, t.ratings)


def movies_without_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return data_quality.movies_without_genres(t.movies, t.movie_genres)


def duplicate_movie_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.duplicate_movie_ids_report(Tables(spark, data_dir).movies)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return data_quality.column_profile(t.movies, t.ratings)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.duplicate_titles(Tables(spark, data_dir).movies)


def catalogue_rows_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.catalogue_rows_in_context(Tables(spark, data_dir).movies)


def records_by_genre_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return deliveries.records_by_genre_and_year(spark, t.movies, t.movie_lines, t.movie_genres)


def harmonise_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean tags, and a table of the replaced spellings beside them."""
    tags = Tables(spark, data_dir).movie_genres
    spellings = written_table(data_quality.genre_spellings(tags), "genre-names")
    written_table(spellings.where("spelling != genre"), "replaced-genre-spellings")
    return written_table(data_quality.harmonise_genre_tags(tags, spellings), "harmonised-genre-tags")


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return written_table(reports.movie_scorecard(t.movies, t.movie_genres, t.ratings), "movie-scorecard")


def movie_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.movie_peer_comparison(t.movies, t.movie_genres)


def release_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.release_year_coverage(spark, t.movies, t.movie_lines)


def genre_rating_summary_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.genre_rating_summary_from_lines(t.genre_lines, scan_parquet(spark, t.path("rating_lines")))


# Rating activity and catalogue composition.


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.movie_rating_stats(Tables(spark, data_dir).ratings)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_rating_stats(Tables(spark, data_dir).ratings)


def rating_histogram_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.rating_histogram_by_genre(t.movie_genres, t.ratings)


def genre_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.genre_year_activity(t.movie_genres, t.ratings)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.top_movies_per_genre(t.movies, t.movie_genres, t.ratings)


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.most_rated_movies(Tables(spark, data_dir).ratings)


def profit_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.profit_by_genre_decade(t.movies, t.movie_genres)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.genre_cooccurrence(Tables(spark, data_dir).movie_genres)


def user_favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.user_favorite_genre(t.movie_genres, t.ratings)


def high_rater_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.high_rater_share_by_year(Tables(spark, data_dir).ratings)


def popularity_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.popularity_rating_correlation(t.movies, t.movie_genres, t.ratings)


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.genre_year_rollup(t.movie_genres, t.ratings)


def genre_share_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.genre_share_by_release_year(t.movies, t.movie_genres)


def release_to_rating_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.release_to_rating_lag(t.movies, t.movie_genres, t.ratings)


# Rating activity over time.


def rating_zscore_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.rating_zscore_per_user(Tables(spark, data_dir).ratings)


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.monthly_rating_trend(Tables(spark, data_dir).ratings)


def rolling_movie_rating_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.rolling_movie_rating_30d(Tables(spark, data_dir).ratings)


def user_rating_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.user_rating_gaps(Tables(spark, data_dir).ratings)


def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.user_rating_sessions(Tables(spark, data_dir).ratings)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.user_cohort_retention(Tables(spark, data_dir).ratings)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.late_arrival_report(Tables(spark, data_dir).ratings)


def rating_against_prior_opinion(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.rating_against_prior_opinion(Tables(spark, data_dir).ratings)


def next_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.next_rated_movies(Tables(spark, data_dir).ratings)


def parts_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.parts_bought_together(scan_parquet(spark, Tables(spark, data_dir).path("lineitem")))


def event_before_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_before_event(scan_parquet(spark, Tables(spark, data_dir).path("events")))


def weekly_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_series.weekly_trending_movies(Tables(spark, data_dir).ratings)


# Estimates and samples.


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_raters_per_movie(Tables(spark, data_dir).ratings)


def approx_rating_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approximate.approx_rating_quantiles_by_genre(t.movie_genres, t.ratings)


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.heavy_hitter_movies(Tables(spark, data_dir).ratings)


def stratified_ratings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.stratified_ratings_sample(Tables(spark, data_dir).ratings)


def approx_profit_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_profit_quantiles_by_year(Tables(spark, data_dir).movies)


# Synopsis text.


def synopsis_term_frequency_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return synopsis_text.synopsis_term_frequency_by_genre(t.movies, t.movie_genres)


def synopsis_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return synopsis_text.synopsis_copy_groups(Tables(spark, data_dir).movies)


# Streams over the ratings feed.


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def incremental_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, ck = _stream_dirs(spark, "incremental_ratings_ingest")
    return ratings_stream.incremental_ratings_ingest(spark, t.path("ratings"), out, ck)


def daily_movie_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, ck = _stream_dirs(spark, "daily_movie_counts_stream")
    return ratings_stream.daily_movie_counts_stream(spark, t.path("ratings"), out, ck)


def watermarked_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, ck = _stream_dirs(spark, "watermarked_daily_counts_stream")
    return ratings_stream.watermarked_daily_counts_stream(spark, t.path("ratings"), out, ck)


def sliding_genre_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, ck = _stream_dirs(spark, "sliding_genre_activity_stream")
    return ratings_stream.sliding_genre_activity_stream(spark, t.path("ratings"), t.movie_genres, out, ck)


def approx_daily_active_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, ck = _stream_dirs(spark, "approx_daily_active_users_stream")
    return ratings_stream.approx_daily_active_users_stream(spark, t.path("ratings"), out, ck)


def event_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "event_funnel_stream")
    return events_stream.event_funnel_stream(spark, Tables(spark, data_dir).path("events"), out, ck)


def order_lines_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, ck = _stream_dirs(spark, "order_lines_stream_join")
    return events_stream.order_lines_stream_join(spark, t.path("orders"), t.path("lineitem"), out, ck)


# Search.


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the index, from which :func:`vector_search.search_vector_index` answers searches."""
    embeddings = scan_parquet(spark, Tables(spark, data_dir).path("embeddings"))
    return vector_search.nearest_embeddings(embeddings, new_run_dir(spark, "nearest_embeddings"))


def synopsis_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the index, from which :func:`search.search_index` answers searches."""
    folder = new_run_dir(spark, "synopsis_search_index") + "/index"
    search.write_index(search.synopsis_index(Tables(spark, data_dir).movies), folder)
    return search.read_index(spark, folder).drop("part")


# Models and graphs.


def rating_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.rating_model_backtest(Tables(spark, data_dir).ratings)


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rating_bias_model(Tables(spark, data_dir).ratings)


def movie_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.movie_kmeans_clusters(Tables(spark, data_dir).ratings)


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = new_run_dir(spark, "rating_prediction_model") + "/model"
    return models.rating_prediction_model(spark, Tables(spark, data_dir).ratings, model_dir)


def top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = new_run_dir(spark, "top_n_recommendations") + "/model"
    return models.top_n_recommendations(spark, Tables(spark, data_dir).ratings, model_dir)


def genre_from_synopsis_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    model_dir = new_run_dir(spark, "genre_from_synopsis_classifier") + "/model"
    return models.genre_from_synopsis_classifier(spark, t.movies, t.movie_genres, model_dir)


def revenue_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = new_run_dir(spark, "revenue_regressor") + "/model"
    return models.revenue_regressor(spark, Tables(spark, data_dir).movies, model_dir)


def returning_rater_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = new_run_dir(spark, "returning_rater_forecast") + "/model"
    return returning_raters.returning_rater_forecast(spark, Tables(spark, data_dir).ratings, model_dir)


def public_ratings_release(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "public_ratings_release") + "/ratings"
    return public_release.public_ratings_release(spark, Tables(spark, data_dir).ratings, path)


def corating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_graph.corating_components(Tables(spark, data_dir).ratings)


def movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_graph.movie_centrality(Tables(spark, data_dir).ratings)


def user_rating_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, ck = _stream_dirs(spark, "user_rating_sessions_stream")
    return ratings_stream.user_rating_sessions_stream(spark, t.path("ratings"), out, ck)
