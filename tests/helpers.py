"""Comparison helpers shared by the tests."""

import datetime
import math

REL = 1e-9


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.5g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL, abs_tol=REL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got_rows, want_rows):
    got = sorted((tuple(_plain(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_plain(v) for v in r) for r in want_rows), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: got={bad[0][0]} want={bad[0][1]}"



def assert_same_rows(spark_df, con, sql):
    same_rows(spark_df.collect(), con.execute(sql).fetchall())
