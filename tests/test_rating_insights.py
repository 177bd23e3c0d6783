import pytest

from cinelytics import jobs
from cinelytics.plans import rating_insights as ri
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("most_profitable_by_year", ri.MOST_PROFITABLE_BY_YEAR_SQL),
    ("high_rater_share", ri.HIGH_RATER_SHARE_SQL),
    ("genre_rating_summary", ri.GENRE_RATING_SUMMARY_SQL),
    ("synopsis_length_by_period", ri.SYNOPSIS_LENGTH_BY_PERIOD_SQL),
    ("top_rater_by_genre", ri.TOP_RATER_BY_GENRE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)
