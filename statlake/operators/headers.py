"""Header resolution: which source column feeds which target column.

Layouts drift between files, so each file's header is resolved on its own.
Headers are data here (one per file), so resolution is a projection over the
file table built from higher-order functions; it runs on executors and no
header text passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import header_slug, header_upper, split_header


@dataclass(frozen=True)
class KeywordRule:
    """A name matches when it contains every ``all_of`` word, at least one
    ``any_of`` word (if given) and no ``none_of`` word."""

    target: str
    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = field(default_factory=tuple)

    def matches(self, name: Column) -> Column:
        cond = F.lit(True)
        for w in self.all_of:
            cond = cond & name.contains(w)
        if self.any_of:
            any_cond = F.lit(False)
            for w in self.any_of:
                any_cond = any_cond | name.contains(w)
            cond = cond & any_cond
        for w in self.none_of:
            cond = cond & ~name.contains(w)
        return cond


# Keyword rules for benefit payment files, tested in this order on the
# upper-cased, accent-free header names (substring tests).
BENEFIT_RULES: tuple[KeywordRule, ...] = (
    KeywordRule("cod_municipio_siafi", all_of=("SIAFI",)),
    KeywordRule("uf", all_of=("UF",), none_of=("NOME",)),
    KeywordRule("valor", all_of=("VALOR",), any_of=("PARCELA", "BENEFICIO", "PAGO")),
    KeywordRule("nis", all_of=("NIS",)),
    KeywordRule("mes_ref", any_of=("REFER", "COMPET")),
    KeywordRule("nome_municipio", all_of=("MUNIC", "NOME")),
    KeywordRule("cod_municipio_siafi", all_of=("COD", "MUNIC"), none_of=("NOME",)),
)

BENEFIT_REQUIRED = ("nis", "uf", "mes_ref", "valor")
BENEFIT_TARGETS = ("cod_municipio_siafi", "uf", "valor", "nis", "mes_ref", "nome_municipio")

_ASSIGNMENTS = "array<struct<target:string,idx:int>>"


def resolve_by_keywords(names: Column, rules: tuple[KeywordRule, ...],
                        targets: tuple[str, ...] = (),
                        required: tuple[str, ...] = ()) -> Column:
    """Assign targets to columns left to right.

    Each column takes its first matching rule among those whose target is
    still free; later columns cannot take a target already assigned.

    Returns one struct: ``assignments`` (array of ``struct(target, idx)``
    with 0-based indexes), one ``idx_<target>`` field per name in
    ``targets`` and ``complete`` (every ``required`` target found).  Keeping
    it in one expression means the fold is evaluated once per header even
    when filters on the result are pushed down.  Such a filter computes
    ``names`` anew wherever they stand, so the fold takes them as its input
    and does not look them up column by column.
    """
    start = F.expr(f"cast(array() as {_ASSIGNMENTS})")

    def step(acc: Column, column: Column) -> Column:
        name = column["name"]
        taken = F.transform(acc, lambda a: a["target"])
        options = F.array(*[F.when(r.matches(name), F.lit(r.target)) for r in rules])
        free = F.filter(options, lambda t: t.isNotNull() & ~F.array_contains(taken, t))
        chosen = F.struct(F.try_element_at(free, F.lit(1)).alias("target"),
                          column["idx"].alias("idx"))
        return F.when(F.size(free) > 0, F.concat(acc, F.array(chosen))).otherwise(acc)

    def finish(acc: Column) -> Column:
        fields = [acc.alias("assignments")]
        fields += [assigned_index(acc, t).alias(f"idx_{t}") for t in targets]
        complete = F.lit(True)
        for t in required:
            complete = complete & assigned_index(acc, t).isNotNull()
        return F.struct(*fields, complete.alias("complete"))

    columns = F.transform(names, lambda name, i: F.struct(name.alias("name"), i.cast("int").alias("idx")))
    return F.aggregate(F.when(F.size(names) > 0, columns), start, step, finish)


def assigned_index(assignments: Column, target: str) -> Column:
    """0-based column index assigned to ``target``, or null."""
    hit = F.filter(assignments, lambda a: a["target"] == target)
    return F.try_element_at(hit, F.lit(1))["idx"]


def resolve_benefit_files(files: DataFrame) -> DataFrame:
    """Per payment file: raw and normalised header names, the column index of
    every benefit target and the layout status.

    status is ``no_csv`` without a CSV member (or header), ``missing_columns``
    when an id, state, month or amount column is missing, else ``ok``.
    """
    names = split_header(F.col("header"))
    out = (files
           .withColumn("header_names", names)
           .withColumn("header_upper", F.transform(F.col("header_names"), header_upper)))
    res = resolve_by_keywords(F.col("header_upper"), BENEFIT_RULES,
                              BENEFIT_TARGETS, BENEFIT_REQUIRED)
    has_csv = F.col("member").isNotNull() & F.col("header").isNotNull()
    status = (F.when(~has_csv, F.lit("no_csv"))
              .when(~F.col("_res.complete"), F.lit("missing_columns"))
              .otherwise(F.lit("ok")))
    out = out.withColumn("_res", res)
    return out.select(
        *files.columns, "header_names", "header_upper",
        F.col("_res.assignments").alias("assignments"),
        *[F.col(f"_res.idx_{t}").alias(f"idx_{t}") for t in BENEFIT_TARGETS],
        status.alias("status"),
        F.size("header_names").alias("n_fields"))


def dedupe_names(names: Column) -> Column:
    """Second and later occurrences of a name get the first free suffix
    ``_2``, ``_3``, ... among the names already assigned, in column order."""
    start = F.expr("cast(array() as array<string>)")

    def step(acc: Column, name: Column) -> Column:
        # Suffix candidates _2 .. _(n+1) always contain a free one.
        cands = F.transform(F.sequence(F.lit(2), F.size(acc) + 2),
                            lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(cands, lambda c: ~F.array_contains(acc, c))
        nxt = F.when(F.array_contains(acc, name), F.try_element_at(free, F.lit(1))).otherwise(name)
        return F.concat(acc, F.array(nxt))

    return F.aggregate(names, start, step)


def slug_names(raw_names: Column) -> Column:
    """Slug spelling of every name, deduplicated."""
    return dedupe_names(F.transform(raw_names, header_slug))


# Fragment rules for municipal GDP files: each target takes the first column
# whose slug contains the fragment.
GDP_FRAGMENTS: tuple[tuple[str, str], ...] = (
    ("ano", "ano"),
    ("cod_regiao", "codigo_da_grande_regiao"),
    ("regiao", "nome_da_grande_regiao"),
    ("uf", "sigla_da_unidade_da_federacao"),
    ("cod_municipio_ibge", "codigo_do_municipio"),
    ("nome_municipio", "nome_do_municipio"),
    ("vab_agro", "valor_adicionado_bruto_da_agropecuaria"),
    ("vab_industria", "valor_adicionado_bruto_da_industria"),
    ("vab_servicos", "valor_adicionado_bruto_dos_servicos"),
    ("vab_publico", "valor_adicionado_bruto_da_administracao"),
    ("impostos", "impostos_liquidos"),
    ("pib", "produto_interno_bruto_a_precos"),
    ("pib_per_capita", "produto_interno_bruto_per_capita"),
)

# Columns of a GDP file that hold measures (parsed as numbers in silver).
GDP_MEASURE_WORDS = ("valor_adicionado", "impostos", "produto_interno", "pib")
GDP_MEASURE_EXCLUDE = "atividade"


def resolve_by_fragment(slugs: Column, fragment: str, avoid: str | None = None) -> Column:
    """0-based index of the first slug containing ``fragment``.

    With ``avoid``: when the first match contains it, the second match is
    used; if that one also contains it (or is missing) the target is absent.
    """
    idx = F.filter(F.sequence(F.lit(0), F.size(slugs) - 1),
                   lambda i: F.element_at(slugs, i + 1).contains(fragment))
    first = F.try_element_at(idx, F.lit(1))
    if avoid is None:
        return first
    second = F.try_element_at(idx, F.lit(2))
    pick = F.when(F.try_element_at(slugs, first + 1).contains(avoid), second).otherwise(first)
    return F.when(pick.isNotNull() & ~F.try_element_at(slugs, pick + 1).contains(avoid), pick)


def gdp_resolution(slugs: Column) -> dict[str, Column]:
    """Index column expression per GDP target."""
    return {t: resolve_by_fragment(slugs, frag, "per_capita" if t == "pib" else None)
            for t, frag in GDP_FRAGMENTS}
