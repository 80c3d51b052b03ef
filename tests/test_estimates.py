"""Estimate jobs against exact answers computed by DuckDB."""

from __future__ import annotations

from sparktally.plans import corpus, domains

from .conftest import duck_over


def test_distinct_words_within_five_percent(spark, tables):
    est = corpus.run_approx_distinct_words(spark, tables).first().distinct_words
    exact = duck_over(tables).execute("WITH" + corpus.CORPUS_CTE + "SELECT count(*) FROM counts").fetchone()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, tables):
    got = {r.word: r.cnt for r in corpus.run_approx_top_words(spark, tables).collect()}
    con = duck_over(tables)
    exact = dict(con.execute("WITH" + corpus.CORPUS_CTE + "SELECT word, cnt FROM counts").fetchall())
    n = sum(exact.values())
    for word, cnt in exact.items():
        if cnt > 0.001 * n:
            assert word in got
        if cnt < 0.0005 * n:
            assert word not in got
    for word, cnt in got.items():
        assert abs(cnt - exact[word]) <= 0.0005 * n


def test_distinct_domains_per_day_within_five_percent(spark, tables):
    got = {r.day: r.distinct_domains for r in domains.run_approx_domain_distinct_per_day(spark, tables).collect()}
    sql = domains.OBSERVATIONS_CTE.replace("GROUP BY row_key, qualifier, version", "GROUP BY row_key, qualifier, version, value")
    exact = dict(
        duck_over(tables).execute(
            "WITH" + sql + "SELECT CAST(to_timestamp(version / 1000) AS DATE), count(DISTINCT domain) "
            "FROM obs_dom WHERE domain <> '' GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_split_point_estimates_lie_near_their_positions(spark, tables):
    got = {r.idx: r.row_key for r in domains.run_approx_split_points(spark, tables).collect()}
    keys = [r[0] for r in duck_over(tables).execute("SELECT row_key FROM rank_cells ORDER BY row_key").fetchall()]
    n = len(keys)
    assert sorted(got) == list(range(1, 16))
    for i, key in got.items():
        target = i * n / 16
        positions = [p for p, k in enumerate(keys) if k == key]
        assert any(abs(p - target) <= n / 100 for p in positions)


def test_sampled_split_points_stay_within_one_percent(spark):
    from sparktally.operators.cells import approx_split_points

    n = 200_000
    # Made-up keys: a hot key holding a third of the rows, the rest spread over 5,000 keys.
    df = spark.range(n).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('k', lpad(CAST(id % 5000 AS STRING), 4, '0')) END AS row_key"
    )
    keys = sorted(r.row_key for r in df.collect())
    first = {}
    last = {}
    for p, k in enumerate(keys):
        first.setdefault(k, p)
        last[k] = p
    got = {r.idx: r.row_key for r in approx_split_points(df, 16, sample_rows=50_000).collect()}
    assert sorted(got) == list(range(1, 16))
    for i, key in got.items():
        target = i * n / 16
        assert first[key] - n / 100 <= target <= last[key] + n / 100
