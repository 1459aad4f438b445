"""Each job against its SQL restatement, on the smallest tables and on the odd ones.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import pytest

from hirelens.plans import dashboard, labelling, reports, warehouse

from conftest import assert_same_rows, data_dir, duck

PAIRS = [
    (warehouse.ingest_raw_postings, warehouse.INGEST_RAW_POSTINGS_SQL),
    (warehouse.record_job_ids, warehouse.RECORD_JOB_IDS_SQL),
    (warehouse.date_text_resolution, warehouse.DATE_TEXT_RESOLUTION_SQL),
    (warehouse.title_roles, warehouse.TITLE_ROLES_SQL),
    (warehouse.stage_postings, warehouse.STAGED_POSTINGS_SQL),
    (warehouse.taxonomy_phrases, warehouse.TAXONOMY_PHRASES_SQL),
    (warehouse.extract_skills, warehouse.EXTRACT_SKILLS_SQL),
    (warehouse.duplicate_postings, warehouse.DUPLICATE_POSTINGS_SQL),
    (warehouse.merge_new_postings, warehouse.STAGED_POSTINGS_SQL),
    (reports.location_role_mix, reports.LOCATION_ROLE_MIX_SQL),
    (reports.daily_postings, reports.DAILY_POSTINGS_SQL),
    (reports.company_skill_demand, reports.COMPANY_SKILL_DEMAND_SQL),
    (reports.role_skill_share, reports.ROLE_SKILL_SHARE_SQL),
    (reports.skill_pairs, reports.SKILL_PAIRS_SQL),
    (reports.postings_without_skills, reports.POSTINGS_WITHOUT_SKILLS_SQL),
    (reports.unmatched_labels, reports.UNMATCHED_LABELS_SQL),
    (reports.skill_cooccurrence_lift, reports.SKILL_COOCCURRENCE_LIFT_SQL),
    (reports.company_role_mix, reports.COMPANY_ROLE_MIX_SQL),
    (reports.state_skill_demand, reports.STATE_SKILL_DEMAND_SQL),
    (reports.taxonomy_candidates, reports.TAXONOMY_CANDIDATES_SQL),
    (dashboard.date_bounds, dashboard.DATE_BOUNDS_SQL),
    (dashboard.role_options, dashboard.ROLE_OPTIONS_SQL),
    (dashboard.kpis, dashboard.KPIS_SQL),
    (dashboard.daily_headlines, dashboard.DAILY_HEADLINES_SQL),
    (dashboard.skill_counts, dashboard.SKILL_COUNTS_SQL),
    (dashboard.top_skills, dashboard.TOP_SKILLS_SQL),
    (dashboard.skill_options, dashboard.SKILL_OPTIONS_SQL),
    (dashboard.skill_trend, dashboard.SKILL_TREND_SQL),
    (dashboard.skill_trend_all, dashboard.SKILL_TREND_ALL_SQL),
    (dashboard.role_skill_counts, dashboard.ROLE_SKILL_COUNTS_SQL),
    (dashboard.top_skills_by_role, dashboard.TOP_SKILLS_BY_ROLE_SQL),
    (dashboard.category_mentions, dashboard.CATEGORY_MENTIONS_SQL),
    (labelling.fetch_postings, labelling.FETCH_POSTINGS_SQL),
    (labelling.prefill_labels, labelling.PREFILL_LABELS_SQL),
    (labelling.standardize_labels, labelling.STANDARDIZE_LABELS_SQL),
    (labelling.canonical_labels, labelling.CANONICAL_LABELS_SQL),
    (labelling.labelled_rows, labelling.LABELLED_ROWS_SQL),
    (labelling.label_distribution, labelling.LABEL_DISTRIBUTION_SQL),
    (labelling.training_set, labelling.TRAINING_SET_SQL),
    (labelling.training_summary, labelling.TRAINING_SUMMARY_SQL),
    (labelling.export_labels_csv, labelling.EXPORT_LABELS_CSV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_build_warehouse_counts(spark, small_dir):
    assert_same_rows(warehouse.build_warehouse(spark, small_dir), duck(small_dir),
                     warehouse.BUILD_WAREHOUSE_SQL)


def test_table_profile(spark, small_dir):
    row = warehouse.table_profile(spark, small_dir).first()
    staged = warehouse.stage_postings(spark, small_dir)
    assert row.row_count == staged.count()
    assert row.column_count == 12
    assert row.column_names == staged.columns
