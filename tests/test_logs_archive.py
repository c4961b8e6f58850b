import pytest

from streamlens.plans import logs, logs_sql
from tests.oracle import assert_same

LOG_JOBS = [("log_clean", ()), ("cleaned_log_records", ("value",)), ("log_score_product", ()),
            ("country_log_scores", ()), ("area_code_mapping", ()), ("area_mapping_changes", ()),
            ("country_area_current", ()), ("all_topic_messages", ()),
            ("log_quarantine", ())]


@pytest.mark.parametrize("name,json_cols", LOG_JOBS)
def test_logs_match_reference_sql(spark, sf001, name, json_cols):
    assert_same(getattr(logs, name)(spark, sf001), getattr(logs_sql, f"{name.upper()}_SQL"),
                sf001, json_cols)


@pytest.mark.parametrize("mod,name", [(logs, "log_clean"), (logs, "area_mapping_changes")
                                      ])
def test_odd_rows(spark, odd, mod, name):
    assert_same(getattr(mod, name)(spark, odd), getattr(logs_sql, f"{name.upper()}_SQL"), odd)
