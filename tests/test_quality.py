"""Declared checks, profiles, id audits and the scorecard against reference SQL."""

from __future__ import annotations

import pytest
from conftest import compare_with_sql

from benefitlake.operators.quality import checks as checks_sql
from benefitlake.operators.quality import profiles as profiles_sql
from benefitlake.plans import quality

CASES = [
    ("check_not_null", checks_sql.CHECK_NOT_NULL_SQL),
    ("check_unique", checks_sql.CHECK_UNIQUE_SQL),
    ("check_accepted_values", checks_sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", checks_sql.CHECK_RELATIONSHIPS_SQL),
    ("quality_report", checks_sql.QUALITY_REPORT_SQL),
    ("declared_checks_report", checks_sql.DECLARED_CHECKS_REPORT_SQL),
    ("key_profile", profiles_sql.KEY_PROFILE_SQL),
    ("null_profile", profiles_sql.NULL_PROFILE_SQL),
    ("members_script_checks", profiles_sql.MEMBERS_SCRIPT_CHECKS_SQL),
    ("contributions_script_checks", profiles_sql.CONTRIBUTIONS_SCRIPT_CHECKS_SQL),
    ("cpr_validation", profiles_sql.CPR_VALIDATION_SQL),
    ("cvr_validation", profiles_sql.CVR_VALIDATION_SQL),
    ("check_temporal", profiles_sql.CHECK_TEMPORAL_SQL),
    ("quality_scorecard", profiles_sql.QUALITY_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_job(spark, sf001, name, sql):
    compare_with_sql(getattr(quality, name)(spark, sf001), sf001, sql)


def test_checks_on_odd_rows(spark, data_root):
    import os

    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    compare_with_sql(quality.quality_report(spark, odd), odd, checks_sql.QUALITY_REPORT_SQL)
