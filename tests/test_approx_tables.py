"""Approximate jobs on the stored tables, checked against exact SQL counts."""

from logflow.plans import access_reports, access_sql


def test_distinct_users_within_five_percent(spark, sf_dir, duck):
    exact = dict(duck.execute(access_sql.PARSED_POSITIONS_CTE + """
        SELECT strftime(ts, '%Y-%m-%d'), count(DISTINCT user_name) FROM valid GROUP BY 1""").fetchall())
    est = {r.day: r.users_estimate for r in access_reports.distinct_users_by_day_approx(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_kmeans_fit_on_readings_is_a_fixed_point(spark, sf_dir):
    from logflow.operators import readings as rd
    from logflow.plans import models

    fit = models.kmeans_fit(spark, sf_dir).collect()
    centres = [r.centre for r in sorted(fit, key=lambda r: r.cluster)]
    points = models.readings(spark, sf_dir).select("features")
    assigned = rd.assign(points, centres).collect()
    assert sum(r.size for r in fit) == len(assigned) and all(r.size > 0 for r in fit)
    cost = sum(r.distance for r in assigned)
    assert abs(cost - fit[0].cost) <= 1e-6 * cost
    for i, c in enumerate(centres):
        members = [r.features for r in assigned if r.cluster == i]
        mean = [sum(v[j] for v in members) / len(members) for j in range(11)]
        assert all(abs(a - b) <= 1e-6 * max(1.0, abs(b)) for a, b in zip(mean, c))
