"""Every panel of the saved views against counts over the plain (view, posting, skill) rows."""

import collections

from hirelens.plans import dashboard, inputs
from hirelens.sources.tables import read_table


def test_refreshed_panels_match_plain_counts(spark, small_dir, tmp_path):
    report = dashboard.skill_dashboard(spark, small_dir, str(tmp_path)).collect()
    root = f"{tmp_path}/panels"

    def panel(name, *columns):
        return {tuple(r) for r in read_table(spark, root, name, columns).collect()}
    rows = read_table(spark, root, "view_mentions").collect()
    jobs = read_table(spark, root, "view_jobs").collect()
    views = {v.view_id: v for v in inputs.views(spark, small_dir).collect()}
    assert rows and jobs
    skills, roles, days = (collections.defaultdict(collections.Counter) for _ in range(3))
    for r in rows:
        skills[r.view_id][r.skill] += 1
        roles[r.view_id, r.role_family][r.skill] += 1
        days[r.view_id, r.skill][r.posted_date] += 1
    kept = collections.Counter(j.view_id for j in jobs)
    assert panel("view_kpis", "view_id", "jobs", "mentions", "skills") == {
        (v, kept[v], sum(skills[v].values()), len(skills[v])) for v in views}

    def best(counts, k):
        return sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:k]
    assert panel("view_top_skills", "view_id", "skill", "mentions") == {
        (v, *x) for v in views for x in best(skills[v], views[v].top_n)}
    assert panel("view_top_skills_by_role", "view_id", "role_family", "skill", "mentions") == {
        (*g, *x) for g, counts in roles.items() for x in best(counts, 10)}
    assert panel("view_skill_options", "view_id", "skill") == {(v, s) for v in views for s in skills[v]}
    assert panel("view_skill_trend", "view_id", "posted_date", "mentions") == {
        (v, d, n) for v in views for d, n in days[v, views[v].trend_skill].items() if d is not None}
    written = collections.Counter(r.view_id for r in rows)
    assert {r.view_id: r.rows for r in report if r.panel == "view_mentions"} == written
