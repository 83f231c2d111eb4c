"""Physical plans: built-in expressions only, top-k without a full sort, pushdown."""

from cadastro.plans import companies, establishments, feed, joined, partners, quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_queries_stay_in_the_jvm(spark, data_root):
    base = f"{data_root}/sf0.01"
    for q in [
        companies.capital_by_size,
        companies.company_name_search_accent_insensitive,
        joined.establishment_starts_per_year,
        establishments.secondary_activity_counts,
        establishments.establishment_contacts_clean,
        quality.null_profile_raw_tables,
        feed.status_transition_counts,
    ]:
        text = plan(q(spark, base))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, q.__name__


def test_top_k_plans_without_full_sort(spark, data_root):
    text = plan(partners.partner_latest_top3(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in text


def test_prefix_filter_and_projection_reach_the_scan(spark, data_root):
    df = partners.partner_name_prefix_suffix(spark, f"{data_root}/sf0.01")
    text = plan(df)
    assert "StringStartsWith(nome_do_socio_ou_razao_social,LORENA)" in text
    assert "ReadSchema: struct<nome_do_socio_ou_razao_social:string>" in text


def test_year_filters_reach_the_scan(spark, data_root):
    for query, column in [
        (joined.establishment_starts_per_year, "data_de_inicio_atividade"),
        (partners.partner_entries_per_year, "data_de_entrada_sociedade"),
    ]:
        assert f"GreaterThanOrEqual({column},2010)" in plan(query(spark, f"{data_root}/sf0.01"))
