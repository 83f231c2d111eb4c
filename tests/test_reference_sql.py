"""Every query that has reference SQL returns the same multiset as DuckDB."""

import pytest

from cadastro.plans import (
    activities,
    companies,
    deliveries,
    establishments,
    exports,
    feed,
    groups,
    joined,
    partners,
    profiles,
    quality,
    successors,
)
from tests.conftest import duck, multiset

CASES = [
    (companies.companies_capital_equals_50, companies.COMPANIES_CAPITAL_EQUALS_50_SQL),
    (companies.companies_name_contains_restaurante, companies.COMPANIES_NAME_CONTAINS_RESTAURANTE_SQL),
    (companies.capital_by_size, companies.CAPITAL_BY_SIZE_SQL),
    (companies.capital_quartiles_exact, companies.CAPITAL_QUARTILES_EXACT_SQL),
    (companies.capital_parse_failures, companies.CAPITAL_PARSE_FAILURES_SQL),
    (companies.capital_by_legal_nature, companies.CAPITAL_BY_LEGAL_NATURE_SQL),
    (companies.company_name_search_accent_insensitive, companies.COMPANY_NAME_SEARCH_ACCENT_INSENSITIVE_SQL),
    (companies.company_size_by_state, companies.COMPANY_SIZE_BY_STATE_SQL),
    (joined.sql_companies_all, joined.SQL_COMPANIES_ALL_SQL),
    (joined.sql_capital_equals_50, joined.SQL_CAPITAL_EQUALS_50_SQL),
    (joined.sql_mean_capital_by_size, joined.SQL_MEAN_CAPITAL_BY_SIZE_SQL),
    (joined.establishments_with_company, joined.ESTABLISHMENTS_WITH_COMPANY_SQL),
    (joined.establishment_starts_per_year, joined.ESTABLISHMENT_STARTS_PER_YEAR_SQL),
    (joined.establishment_starts_with_total, joined.ESTABLISHMENT_STARTS_WITH_TOTAL_SQL),
    (joined.sql_starts_per_year, joined.SQL_STARTS_PER_YEAR_SQL),
    (joined.sql_starts_with_total, joined.SQL_STARTS_WITH_TOTAL_SQL),
    (partners.partner_entry_years, partners.PARTNER_ENTRY_YEARS_SQL),
    (partners.partner_null_profile, partners.PARTNER_NULL_PROFILE_SQL),
    (partners.partner_name_prefix_suffix, partners.PARTNER_NAME_PREFIX_SUFFIX_SQL),
    (partners.partner_entries_per_year, partners.PARTNER_ENTRIES_PER_YEAR_SQL),
    (partners.partners_per_company_distribution, partners.PARTNERS_PER_COMPANY_DISTRIBUTION_SQL),
    (partners.multi_company_partners, partners.MULTI_COMPANY_PARTNERS_SQL),
    (partners.foreign_partners_by_country, partners.FOREIGN_PARTNERS_BY_COUNTRY_SQL),
    (establishments.establishment_start_dates, establishments.ESTABLISHMENT_START_DATES_SQL),
    (establishments.distinct_establishments, establishments.DISTINCT_ESTABLISHMENTS_SQL),
    (establishments.active_establishments_by_state, establishments.ACTIVE_ESTABLISHMENTS_BY_STATE_SQL),
    (establishments.top_municipalities_per_state, establishments.TOP_MUNICIPALITIES_PER_STATE_SQL),
    (establishments.main_activity_by_state, establishments.MAIN_ACTIVITY_BY_STATE_SQL),
    (establishments.secondary_activity_counts, establishments.SECONDARY_ACTIVITY_COUNTS_SQL),
    (establishments.openings_closures_monthly, establishments.OPENINGS_CLOSURES_MONTHLY_SQL),
    (establishments.survival_by_start_cohort, establishments.SURVIVAL_BY_START_COHORT_SQL),
    (establishments.closure_age_by_state, establishments.CLOSURE_AGE_BY_STATE_SQL),
    (establishments.head_office_check, establishments.HEAD_OFFICE_CHECK_SQL),
    (profiles.company_profile, profiles.COMPANY_PROFILE_SQL),
    (quality.orphan_establishments, quality.ORPHAN_ESTABLISHMENTS_SQL),
    (quality.companies_without_establishments, quality.COMPANIES_WITHOUT_ESTABLISHMENTS_SQL),
    (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (quality.load_row_counts, quality.LOAD_ROW_COUNTS_SQL),
    (quality.null_profile_raw_tables, quality.NULL_PROFILE_RAW_TABLES_SQL),
    (quality.compact_date_validity, quality.COMPACT_DATE_VALIDITY_SQL),
    (establishments.establishment_contacts_clean, establishments.ESTABLISHMENT_CONTACTS_CLEAN_SQL),
    (establishments.email_domains_top, establishments.EMAIL_DOMAINS_TOP_SQL),
    (establishments.shared_phone_numbers, establishments.SHARED_PHONE_NUMBERS_SQL),
    (establishments.cnpj_check_digits, establishments.CNPJ_CHECK_DIGITS_SQL),
    (establishments.activity_concentration_by_municipality, establishments.ACTIVITY_CONCENTRATION_BY_MUNICIPALITY_SQL),
    (feed.status_transition_counts, feed.STATUS_TRANSITION_COUNTS_SQL),
    (feed.status_history_periods, feed.STATUS_HISTORY_PERIODS_SQL),
    (feed.establishment_event_sessions, feed.ESTABLISHMENT_EVENT_SESSIONS_SQL),
    (feed.late_events_quarantine, feed.LATE_EVENTS_QUARANTINE_SQL),
    (feed.feed_orphan_events, feed.FEED_ORPHAN_EVENTS_SQL),
    (feed.status_current_merge, feed.STATUS_CURRENT_MERGE_SQL),
    (groups.corporate_groups, groups.CORPORATE_GROUPS_SQL),
    (groups.ultimate_controllers, groups.ULTIMATE_CONTROLLERS_SQL),
    (exports.raw_export_parse, exports.RAW_EXPORT_PARSE_SQL),
    (exports.companies_upsert_from_export, exports.COMPANIES_UPSERT_FROM_EXPORT_SQL),
    (exports.csv_roundtrip_companies, exports.CSV_ROUNDTRIP_COMPANIES_SQL),
    (exports.companies_by_size_partitions, exports.COMPANIES_BY_SIZE_PARTITIONS_SQL),
    (exports.ancient_dates_roundtrip, exports.ANCIENT_DATES_ROUNDTRIP_SQL),
    (exports.establishments_by_state_partitions, exports.ESTABLISHMENTS_BY_STATE_PARTITIONS_SQL),
    (activities.activity_associations, activities.ACTIVITY_ASSOCIATIONS_SQL),
    (successors.successor_companies, successors.SUCCESSOR_COMPANIES_SQL),
    (deliveries.export_change_log, deliveries.EXPORT_CHANGE_LOG_SQL),
    (deliveries.delivery_drift_report, deliveries.DELIVERY_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    got = multiset(query(spark, base).collect())
    expected = multiset(duck(base).execute(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize(
    "query", [joined.establishment_starts_per_year, joined.sql_starts_per_year, joined.establishment_starts_with_total, joined.sql_starts_with_total]
)
def test_yearly_reports_keep_their_order(spark, data_root, query):
    rows = [tuple(r) for r in query(spark, f"{data_root}/sf0.01").collect()]
    labels = [r[0] for r in rows]
    years = [int(x) for x in labels if x != "Total"]
    assert years == sorted(years) and min(years) >= 2010
    if "Total" in labels:
        assert labels[-1] == "Total" and rows[-1][1] == sum(r[1] for r in rows[:-1])


def test_twins_agree_row_for_row(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert [tuple(r) for r in joined.establishment_starts_per_year(spark, base).collect()] == [
        tuple(r) for r in joined.sql_starts_per_year(spark, base).collect()
    ]


def test_all_twins_agree(spark, data_root):
    base = f"{data_root}/odd"
    assert multiset(companies.companies_capital_equals_50(spark, base).collect()) == multiset(
        joined.sql_capital_equals_50(spark, base).collect()
    )
    by_size = {r[0]: r[1] for r in companies.capital_by_size(spark, base).collect()}
    assert {r[0]: r[1] for r in joined.sql_mean_capital_by_size(spark, base).collect()} == by_size
    assert [tuple(r) for r in joined.establishment_starts_with_total(spark, base).collect()] == [
        tuple(r) for r in joined.sql_starts_with_total(spark, base).collect()
    ]
    assert multiset(joined.sql_companies_all(spark, base).collect()) == multiset(
        companies.tables.companies(spark, base).collect()
    )
