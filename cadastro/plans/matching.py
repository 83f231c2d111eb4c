"""Entity resolution for partners and near-duplicate company names.

Both compare distinct names, so a name with a million rows is one name.
Partner names that share a form are linked with the first name that has it, and
no other pairs are made.  Company names are paired only when they share a
string one letter shorter, which few names can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastro.functions.text import fold_accents_upper
from cadastro.operators.graph import connected_components
from cadastro.operators.similarity import similar_texts
from cadastro.operators.skew import join_splitting_hot_keys
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables

# Legal-form words that do not distinguish one company name from another.
LEGAL_FORM_WORDS = ["LTDA", "ME", "EPP", "SA", "S A", "S/A", "EIRELI", "MEI", "CIA", "LIMITADA"]


def name_tokens(c) -> Column:
    """Accent-free upper-case words of a name (letters and digits only)."""
    cleaned = F.regexp_replace(fold_accents_upper(c), r"[^A-Z0-9]+", " ")
    return F.filter(F.split(F.trim(cleaned), " "), lambda w: w != "")


def deletion_variants(key) -> Column:
    """The key itself and every string obtained by deleting one character."""
    k = F.col(key) if isinstance(key, str) else key
    deleted = F.transform(
        F.sequence(F.lit(1), F.length(k)),
        lambda i: F.concat(F.substring(k, F.lit(1), i - 1), F.substring(k, i + 1, F.length(k))),
    )
    return F.when(F.length(k) > 0, F.array_distinct(F.concat(F.array(k), deleted))).otherwise(F.array(k))


def _linked_groups(names: DataFrame) -> DataFrame:
    """Groups of names that share a form under one tax number, directly or through others.

    ``names`` has distinct ``id`` with ``documento`` and ``palavras``.  Returns
    ``id`` and ``grupo`` (the smallest id of the group) for names that share a
    form.  Names are numbered first, as each has dozens of forms.
    """
    numbered = names.select("id", "documento", "palavras").withColumn("numero", F.monotonically_increasing_id()).checkpoint()
    forms = numbered.select("numero", "documento", F.explode(F.transform(name_forms(), lambda t: F.xxhash64(t))).alias("forma"))
    least = F.min("numero").over(Window.partitionBy("documento", "forma"))
    edges = forms.select("numero", least.alias("menor")).where("numero <> menor").distinct().checkpoint()
    labels = connected_components(edges.select(F.col("numero").alias("node")), edges, "numero", "menor")
    members = numbered.select("id", F.col("numero").alias("node")).join(labels, "node").select("id", "component").checkpoint()
    return members.join(members.groupBy("component").agg(F.min("id").alias("grupo")), "component").select("id", "grupo")


def name_forms() -> Column:
    """Texts of which two spellings of one person's name share at least one.

    These are the joined words, the first and last word joined, and, for names
    that don't begin with an initial, the joined words with one letter deleted.
    The last kind also holds a final A or O of the first name, as PAULO and
    PAULA are two people and not a typo.
    """
    first, joined = F.try_element_at("palavras", F.lit(1)), F.array_join("palavras", "")
    outer = F.when(F.size("palavras") >= 2, F.concat(first, F.try_element_at("palavras", F.lit(-1))))
    ending = F.regexp_extract(first, "[AO]\\z", 0)
    typos = F.when(
        F.length(first) >= 3, F.transform(deletion_variants(joined), lambda v: F.concat(ending, F.lit("-"), v))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.array_compact(F.concat(F.array(joined, outer), typos)))


def _with_initials(names: DataFrame) -> DataFrame:
    """Give groups that only know an initial ("L. DIAS") to the one person with
    that number, initial and last name; with two such persons they stay apart."""
    described = names.where(F.size("palavras") >= 2).select(
        "grupo",
        F.length(F.try_element_at("palavras", F.lit(1))).alias("letras"),
        F.concat_ws("|", "documento", F.substring(F.try_element_at("palavras", F.lit(1)), 1, 1), F.try_element_at("palavras", F.lit(-1))).alias("inicial"),
    )
    only = lambda c: F.when(F.min(c) == F.max(c), F.min(c))
    full = described.where("letras > 1").groupBy("inicial").agg(only("grupo").alias("pessoa")).where("pessoa is not null")
    initials = described.groupBy("grupo").agg(F.max("letras").alias("letras"), only("inicial").alias("inicial")).where("letras = 1")
    moved = initials.join(full, "inicial").select("grupo", "pessoa")
    return names.join(moved, "grupo", "left").withColumn("grupo", F.coalesce("pessoa", "grupo")).drop("pessoa")


def partner_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign a person id to natural-person partner rows across companies.

    Rows with the same masked tax number are the same person when their
    names agree once accents, case, spacing and punctuation are removed
    ("LORENA DIAS" = "LorenaDias"), when first and last names agree
    ("LORENA C. SILVA" = "Lorena Silva"), when one typo sets them apart
    ("LORENNA DIAS"), or when the first name is an initial that fits one
    person only ("L. DIAS").  Persons are the connected groups.  Rows without
    a tax number stay on their own.  Returns each distinct partner row with
    ``pessoa_id`` and the number of rows of that person.
    """
    ensure_checkpoint_dir(spark)
    columns = ["cnpj_basico", "nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio"]
    rows = (
        tables.read_table(spark, base_dir, "socios")
        .where((F.col("identificador_de_socio") == "2") & F.col("nome_do_socio_ou_razao_social").isNotNull())
        .select(*columns)
        .distinct()
        .withColumn("id", F.concat("cnpj_ou_cpf_do_socio", F.lit("|"), F.array_join(name_tokens("nome_do_socio_ou_razao_social"), " ")))
        .checkpoint()
    )
    # The links are found between distinct names, however many rows each has.
    names = (
        rows.where("id is not null")
        .groupBy("id", F.col("cnpj_ou_cpf_do_socio").alias("documento"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .withColumn("palavras", F.filter(F.split(F.expr("substring(id, length(documento) + 2)"), " "), lambda w: w != ""))
        .checkpoint()
    )
    groups = _linked_groups(names)
    grouped = names.join(groups, "id", "left").withColumn("grupo", F.coalesce("grupo", "id"))
    persons = _with_initials(grouped.checkpoint()).checkpoint()
    sizes = persons.groupBy("grupo").agg(F.sum("linhas").alias("linhas_da_pessoa"))
    persons = persons.join(sizes, "grupo").select("id", "grupo", "linhas_da_pessoa")
    numbered = join_splitting_hot_keys(rows.where("id is not null"), persons, "id")
    alone = rows.where("id is null").select(
        *columns, F.sha2(F.concat_ws("\u0001", *columns[:2]), 256).alias("pessoa_id"), F.lit(1).cast("long").alias("linhas_da_pessoa")
    )
    return numbered.select(*columns, F.sha2("grupo", 256).alias("pessoa_id"), "linhas_da_pessoa").unionByName(alone)


def company_name_key(c) -> Column:
    """Name key: accent-free upper-case words without legal-form words and
    numbers, in sorted order (word order and punctuation do not matter)."""
    words = F.filter(
        name_tokens(c), lambda w: ~w.isin(*[x for x in LEGAL_FORM_WORDS if " " not in x and "/" not in x]) & ~w.rlike("^[0-9]+\\z")
    )
    # "S A" and "S/A" become the single letters S and A after cleaning.
    words = F.filter(words, lambda w: ~w.isin("S", "A"))
    return F.array_join(F.array_sort(words), " ")


def company_name_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct companies whose legal names are nearly the same.

    Names are compared by their key: accent-free upper-case words without
    punctuation, legal-form words and numbers, in sorted order.  Two keys are
    near when deleting at most one character from each makes them equal (one
    typo, a plural "S", two swapped letters).

    Companies with equal keys count as one name, which its smallest root
    stands for: each other company is paired with that root (``distancia`` 0),
    and two near names give one pair of their roots (``distancia`` 1 or 2
    edits).  ``empresas`` and ``empresas_semelhantes`` count the companies of
    either name, so a common name costs a row per company and not per pair.
    """
    ensure_checkpoint_dir(spark)
    companies = (
        tables.read_table(spark, base_dir, "empresas")
        .select("cnpj_basico", company_name_key("razao_social_nome_empresarial").alias("chave"))
        .where("cnpj_basico is not null and chave <> ''")
        .distinct()
        .checkpoint()
    )
    names = (
        companies.groupBy("chave")
        .agg(F.min("cnpj_basico").alias("raiz"), F.count(F.lit(1)).alias("empresas"))
        .withColumn("id", F.xxhash64("chave"))
        .checkpoint()
    )
    equal = join_splitting_hot_keys(companies, names.where("empresas >= 2"), "chave").where("cnpj_basico <> raiz")
    equal = equal.select(
        F.col("raiz").alias("cnpj_basico"),
        F.col("cnpj_basico").alias("cnpj_basico_semelhante"),
        "chave",
        F.col("chave").alias("chave_semelhante"),
        "empresas",
        F.col("empresas").alias("empresas_semelhantes"),
        F.lit(0).alias("distancia"),
    )
    # Only hashes are shuffled to find candidates.  Few distinct names can
    # share one shortened string: it and those with one more letter.
    hashes = F.transform(deletion_variants("chave"), lambda v: F.xxhash64(v))
    shortened = names.select("id", F.explode(hashes).alias("curta"))
    other = shortened.withColumnRenamed("id", "outro")
    candidates = shortened.join(other, "curta").where("id < outro").select("id", "outro").distinct()
    a = names.select("id", F.struct("raiz", "chave", "empresas").alias("a"))
    b = names.select(F.col("id").alias("outro"), F.struct("raiz", "chave", "empresas").alias("b"))
    near = (
        candidates.join(a, "id")
        .join(b, "outro")
        .where((F.col("a.raiz") != F.col("b.raiz")) & F.arrays_overlap(deletion_variants(F.col("a.chave")), deletion_variants(F.col("b.chave"))))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .select(
            F.col("a.raiz").alias("cnpj_basico"),
            F.col("b.raiz").alias("cnpj_basico_semelhante"),
            F.col("a.chave").alias("chave"),
            F.col("b.chave").alias("chave_semelhante"),
            F.col("a.empresas").alias("empresas"),
            F.col("b.empresas").alias("empresas_semelhantes"),
            F.levenshtein("a.chave", "b.chave").alias("distancia"),
        )
    )
    return equal.unionByName(near)


def paper_company_matches(spark: SparkSession, base_dir: str, semelhanca: float = 0.6) -> DataFrame:
    """Registered company names that resemble those of companies known from paper only.

    Names are compared by their key (see :func:`company_name_key`) and the runs
    of three characters in it, rare ones counting more, so that several typing
    errors leave a name recognisable.  One row per paper company and resembling
    name; ``empresas`` counts the registered companies of that name.
    """
    ensure_checkpoint_dir(spark)
    named = lambda table, column: (
        tables.read_table(spark, base_dir, table).select("cnpj_basico", company_name_key(column).alias("texto")).where("texto <> ''").distinct().checkpoint()
    )
    paper, registered = named("empresas_em_papel", "razao_social"), named("empresas", "razao_social_nome_empresarial")
    sizes = registered.groupBy(F.col("texto").alias("outro")).agg(F.count(F.lit(1)).alias("empresas"))
    pairs = similar_texts(paper, registered, semelhanca).join(sizes, "outro")
    return paper.join(pairs, "texto").select("cnpj_basico", F.col("outro").alias("nome"), "semelhanca", "empresas")
