import pytest
from sqlcheck import assert_same_rows, duck_frame

from tessera.plans import fiscal

CASES = [
    ("top_taxpayers", fiscal.run_top_taxpayers, fiscal.TOP_TAXPAYERS_SQL),
    ("best_day", fiscal.run_best_day, fiscal.BEST_DAY_SQL),
    ("best_day_receipts_only", fiscal.run_best_day_receipts_only, fiscal.BEST_DAY_RECEIPTS_ONLY_SQL),
    ("morning_vs_afternoon", fiscal.run_morning_vs_afternoon, fiscal.MORNING_VS_AFTERNOON_SQL),
    (
        "morning_vs_afternoon_receipts_only",
        fiscal.run_morning_vs_afternoon_receipts_only,
        fiscal.MORNING_VS_AFTERNOON_RECEIPTS_ONLY_SQL,
    ),
    ("transition_violators", fiscal.run_transition_violators, fiscal.TRANSITION_VIOLATORS_SQL),
    ("transition_violators_wide", fiscal.run_transition_violators_wide, fiscal.TRANSITION_VIOLATORS_WIDE_SQL),
    ("receipts_outside_shift", fiscal.run_receipts_outside_shift, fiscal.RECEIPTS_OUTSIDE_SHIFT_SQL),
    (
        "register_transition_violations",
        fiscal.run_register_transition_violations,
        fiscal.REGISTER_TRANSITION_VIOLATIONS_SQL,
    ),
    ("taxpayer_daily_totals", fiscal.run_taxpayer_daily_totals, fiscal.TAXPAYER_DAILY_TOTALS_SQL),
    ("taxpayer_summary", fiscal.run_taxpayer_summary, fiscal.TAXPAYER_SUMMARY_SQL),
    ("register_shift_totals", fiscal.run_register_shift_totals, fiscal.REGISTER_SHIFT_TOTALS_SQL),
    ("vat_by_taxpayer", fiscal.run_vat_by_taxpayer, fiscal.VAT_BY_TAXPAYER_SQL),
    ("payment_mix_by_taxpayer", fiscal.run_payment_mix_by_taxpayer, fiscal.PAYMENT_MIX_BY_TAXPAYER_SQL),
    ("hourly_receipt_profile", fiscal.run_hourly_receipt_profile, fiscal.HOURLY_RECEIPT_PROFILE_SQL),
    ("duplicate_fiscal_documents", fiscal.run_duplicate_fiscal_documents, fiscal.DUPLICATE_FISCAL_DOCUMENTS_SQL),
    ("late_fiscal_documents", fiscal.run_late_fiscal_documents, fiscal.LATE_FISCAL_DOCUMENTS_SQL),
    ("fiscal_quality_report", fiscal.run_fiscal_quality_report, fiscal.FISCAL_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, run, sql, folder):
    import conftest

    tables = f"{conftest.DATA_ROOT}/{folder}"
    assert_same_rows(run(spark, tables), duck_frame(tables, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_shifts_without_open_match_sql(spark, folder):
    import conftest

    tables = f"{conftest.DATA_ROOT}/{folder}"
    assert_same_rows(fiscal.run_shifts_without_open(spark, tables), duck_frame(tables, fiscal.SHIFTS_WITHOUT_OPEN_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_amount_outliers_agree_with_exact_medians(spark, folder):
    import conftest

    tables = f"{conftest.DATA_ROOT}/{folder}"
    got = {r.document_id for r in fiscal.run_receipt_amount_outliers(spark, tables).collect()}
    exact = duck_frame(
        tables,
        """WITH u AS (SELECT DISTINCT ON (document_id) * FROM fiscal_docs),
        r AS (SELECT document_id, content.user_inn AS inn, content.total_sum AS amount FROM u
              WHERE subtype = 'receipt' AND content.user_inn IS NOT NULL AND content.total_sum IS NOT NULL),
        m AS (SELECT inn, quantile_disc(amount, 0.5) AS med FROM r GROUP BY inn)
        SELECT document_id FROM r JOIN m USING (inn) WHERE med > 0 AND amount >= 100 * med""",
    )
    assert got == set(int(x) for x in exact["document_id"])
    assert got
