"""Test the analysis dataset and the validation of release files against the data dictionary."""

import pytest
from pyspark.sql import functions as F
from cohortloom.plans.release.verification import check_published_release
from tests.support import assert_rows_equal


def entry(var_id, var_type, *codes):
    return {
        "var_id": var_id,
        "var_type": var_type,
        "choices": [{"code": code} for code in codes],
    }


def test_published_files_are_validated_against_codebook(spark, tables):
    key = {"subj_id": 1, "visit_no": 1}
    data_dir = tables(
        clinic_visits=[{"src_row": 1, **key, "sex": "X", "weightkg": 80.0}],
        drug_flags=[],
        late_covariates=[{"src_row": n, **key, "weightkg": 81.0} for n in (1, 2)],
        covariate_manifest=[{"id": "weightkg"}],
        mslt_diaries=[{"src_row": 1, **key, "bedtime1": "2400", "naptime1": 30.0}],
        mailed_surveys=[
            {"src_row": n, "q1_s1": code} for n, code in enumerate([1.0, 1.5, None])
        ],
        codebook=[
            entry("sex", "choices", "M", "F"),
            entry("q1_s1", "choices", "1", "2"),
            entry("agency", "choices"),
            entry("weightkg", "numeric"),
            entry("naptime1", "numeric"),
            entry("bedtime1", "time"),
        ],
    )
    report_df = check_published_release(spark, data_dir)
    assert_rows_equal(
        report_df.filter("status <> 'undefined' OR column_name = 'weightkg_y'"),
        [
            ("main", "sex", "checked", 2, 2),
            ("main", "weightkg_y", "undefined", 2, None),
            ("mslt", "sex", "checked", 1, 1),
            ("mslt", "bedtime1", "checked", 1, 0),
            ("mslt", "naptime1", "checked", 1, 1),
            ("survey", "q1_s1", "checked", 2, 1),
            ("survey", "agency", "no_domain", 0, None),
            ("none", "weightkg", "unreleased", 0, None),
        ],
    )
