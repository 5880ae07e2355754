"""Full-text section rows: assembly into one row per patent, and checks.

A dump holds one row per publication, language and section, often in several
versions (an application text, then a grant with a later date).  Assembly
keeps, for each section, the version with the greatest ``(Date, Detail)``.

Plan shape: one scan with the language and section filter pushed into it,
one shuffle on the publication key.  The per-section ``max`` is combinable,
so a publication that holds a large share of all rows is reduced on the map
side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patmine.functions.cpc import parse_iso_date
from patmine.functions.text import document_key, strip_markup

TITLE, ABSTRACT, DESCRIPTION, CLAIMS = "TITLE", "ABSTR", "DESCR", "CLAIM"


def filter_language(sections: DataFrame, lang: str = "en") -> DataFrame:
    """Section rows of one language (exact text), without the kind and level columns."""
    return sections.where(F.col("Lang") == F.lit(lang)).select("Entity", "EPNumber", "Date", "Lang", "Section", "Detail")


def latest_section_versions(sections: DataFrame, lang: str = "en", names=(TITLE, ABSTRACT, DESCRIPTION), keys=("Entity", "EPNumber")) -> DataFrame:
    """One row per (Entity, EPNumber) with the latest title, abstract and description.

    ``names`` may list other sections too.  Each section is a struct ``(Date, Detail)`` or null when the publication
    has no such row.  Nulls sort lowest, and exact repeats change nothing.
    """
    wanted = filter_language(sections, lang).where(F.col("Section").isin(*names))

    def latest(section: str):
        version = F.struct(F.col("Date").alias("Date"), F.col("Detail").alias("Detail"))
        return F.max(F.when(F.col("Section") == F.lit(section), version)).alias(section)

    return wanted.groupBy(*keys).agg(*[latest(name) for name in names])


def assemble_from_versions(versions: DataFrame, lang: str = "en", replacement: str = "", more: dict[str, Column] | None = None) -> DataFrame:
    """Project latest section versions into patent text rows.

    Publications without a title or a description are dropped; the abstract is
    optional.  Markup is removed from abstract and description only.  ``more`` adds
    columns made from the versions.
    """
    return versions.where(F.col(TITLE).isNotNull() & F.col(DESCRIPTION).isNotNull()).select(
        document_key("Entity", "EPNumber").alias("EPDocNumber"),
        F.col(TITLE)["Date"].alias("Date"),
        F.col(TITLE)["Detail"].alias("Title"),
        strip_markup(F.col(ABSTRACT)["Detail"], replacement).alias("Abstr"),
        strip_markup(F.col(DESCRIPTION)["Detail"], replacement).alias("Descr"),
        F.col("Entity"),
        F.col("EPNumber").alias("IDNumber"),
        F.lit(lang).alias("Lang"),
        *[column.alias(name) for name, column in (more or {}).items()],
    )


def assemble_patents(sections: DataFrame, lang: str = "en", replacement: str = "") -> DataFrame:
    """Section rows -> one row per publication in ``lang``.

    Columns: EPDocNumber, Date, Title, Abstr, Descr, Entity, IDNumber, Lang.
    """
    return assemble_from_versions(latest_section_versions(sections, lang), lang, replacement)


def with_claims(sections: DataFrame, lang: str = "en") -> DataFrame:
    """Assembled publications with their latest claims: ``Claims`` and ``has_claims`` (false without a row of claims)."""
    versions = latest_section_versions(sections, lang, (TITLE, ABSTRACT, DESCRIPTION, CLAIMS))
    return assemble_from_versions(versions, lang, more={"has_claims": F.col(CLAIMS).isNotNull(), "Claims": strip_markup(F.col(CLAIMS)["Detail"])})


def text_history(sections: DataFrame, lang: str = "en") -> DataFrame:
    """From when to when each text of a publication was current.

    Columns: EPDocNumber, valid_from, valid_to, Title, Abstr and Descr.  The text on
    a date is what assembly gives for the rows up to it; rows without a date come
    first.  The last text of a publication has no ``valid_to``.  Versions are reduced
    to one row per date before the shuffle, so exact repeats do not weigh on it.
    """
    dated = latest_section_versions(sections, lang, keys=("Entity", "EPNumber", "Date"))
    by_date = Window.partitionBy("Entity", "EPNumber").orderBy(F.asc_nulls_first("Date"))
    # A later date wins over all earlier ones, so the version in force is the last one met.
    current = dated.select("Entity", "EPNumber", "Date", *[F.last(name, ignorenulls=True).over(by_date).alias(name) for name in (TITLE, ABSTRACT, DESCRIPTION)])
    texts = assemble_from_versions(current, lang, more={"valid_from": F.col("Date")})
    order = Window.partitionBy("Entity", "IDNumber").orderBy(F.asc_nulls_first("valid_from"))
    text = F.struct("Title", "Abstr", "Descr")
    changed = texts.withColumn("_same", F.coalesce(F.lag(text).over(order).eqNullSafe(text), F.lit(False))).where(~F.col("_same"))
    return changed.select("EPDocNumber", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "Title", "Abstr", "Descr")


def dedup_by_key(sections: DataFrame) -> DataFrame:
    """Keep the latest version of each (Entity, EPNumber, Lang, Section).

    The kept row has the greatest ``(Date, Detail, Type, Published)``, compared
    as text with nulls lowest, so the result does not depend on row order.
    """
    best = F.max(F.struct("Date", "Detail", "Type", "Published")).alias("v")
    return sections.groupBy("Entity", "EPNumber", "Lang", "Section").agg(best).select(
        "Entity", "EPNumber", F.col("v.Type").alias("Type"), F.col("v.Date").alias("Date"),
        "Lang", "Section", F.col("v.Published").alias("Published"), F.col("v.Detail").alias("Detail"),
    )


def section_coverage(sections: DataFrame, lang: str = "en") -> DataFrame:
    """Per publication: rows, kinds, which sections exist in ``lang``, assemblable or not."""

    def has(section: str):
        return F.coalesce(
            F.bool_or((F.col("Lang") == F.lit(lang)) & (F.col("Section") == F.lit(section))), F.lit(False)
        )

    return sections.groupBy("Entity", "EPNumber").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Type").alias("n_kinds"),
        has(TITLE).alias("has_title"),
        has(ABSTRACT).alias("has_abstract"),
        has(DESCRIPTION).alias("has_description"),
    ).withColumn("assembled", F.col("has_title") & F.col("has_description"))


def section_row_problem(languages=("en", "de", "fr"), sections=(TITLE, ABSTRACT, DESCRIPTION, CLAIMS)):
    """Name of the first format check a section row fails, or null."""
    return (
        F.when(~F.coalesce(F.col("EPNumber").rlike(r"^[0-9]{7}\z"), F.lit(False)), F.lit("number"))
        .when(parse_iso_date("Date").isNull(), F.lit("date"))
        .when(~F.coalesce(F.col("Lang").isin(*languages), F.lit(False)), F.lit("lang"))
        .when(~F.coalesce(F.col("Section").isin(*sections), F.lit(False)), F.lit("section"))
        .when(F.col("Detail").isNull() | (F.col("Detail") == F.lit("")), F.lit("detail"))
    )


def validate_section_rows(sections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split section rows into (valid rows unchanged, quarantined rows with a reason)."""
    checked = sections.withColumn("reason", section_row_problem())
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def markup_free(sections: DataFrame, replacement: str = "") -> DataFrame:
    """Every section row with its markup removed: Entity, EPNumber, Lang, Section, text."""
    return sections.select("Entity", "EPNumber", "Lang", "Section", strip_markup("Detail", replacement).alias("text"))


def split_paragraphs(sections: DataFrame, pattern: str = r"</?p[^>]*>", section: str = DESCRIPTION) -> DataFrame:
    """Split each ``section`` text on ``pattern``, keeping every piece, empty ones included."""
    return sections.where(F.col("Section") == F.lit(section)).select(
        "Entity", "EPNumber", "Type", "Lang", F.split(F.col("Detail"), pattern, -1).alias("parts")
    )


# Independent SQL (DuckDB dialect) over the section table, used to check the
# operators above.  RE2's '<[^>\n]*>' equals Java's shortest '<.*?>' on a line.

LATEST_SECTION_ROWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY Entity, EPNumber, Lang, Section
    ORDER BY Date DESC NULLS LAST, Detail DESC NULLS LAST, Type DESC NULLS LAST, Published DESC NULLS LAST) AS rn
  FROM patent_sections)
SELECT Entity, EPNumber, Type, Date, Lang, Section, Published, Detail FROM ranked WHERE rn = 1
"""

ASSEMBLED_PATENTS_SQL = """
WITH wanted AS (
  SELECT * FROM patent_sections WHERE Lang = 'en' AND Section IN ('TITLE', 'ABSTR', 'DESCR')),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY Entity, EPNumber, Section ORDER BY Date DESC NULLS LAST, Detail DESC NULLS LAST) AS rn
  FROM wanted),
best AS (SELECT * FROM ranked WHERE rn = 1)
SELECT t.Entity || t.EPNumber AS EPDocNumber, t.Date, t.Detail AS Title,
       regexp_replace(a.Detail, '<[^>\\n]*>', '', 'g') AS Abstr,
       regexp_replace(d.Detail, '<[^>\\n]*>', '', 'g') AS Descr,
       t.Entity, t.EPNumber AS IDNumber, t.Lang
FROM best t
JOIN best d ON d.Entity = t.Entity AND d.EPNumber = t.EPNumber AND d.Section = 'DESCR'
LEFT JOIN best a ON a.Entity = t.Entity AND a.EPNumber = t.EPNumber AND a.Section = 'ABSTR'
WHERE t.Section = 'TITLE'
"""

SECTION_COVERAGE_SQL = """
SELECT Entity, EPNumber, count(*) AS n_rows, count(DISTINCT Type) AS n_kinds,
       coalesce(bool_or(Lang = 'en' AND Section = 'TITLE'), false) AS has_title,
       coalesce(bool_or(Lang = 'en' AND Section = 'ABSTR'), false) AS has_abstract,
       coalesce(bool_or(Lang = 'en' AND Section = 'DESCR'), false) AS has_description,
       coalesce(bool_or(Lang = 'en' AND Section = 'TITLE'), false)
         AND coalesce(bool_or(Lang = 'en' AND Section = 'DESCR'), false) AS assembled
FROM patent_sections GROUP BY Entity, EPNumber
"""

QUARANTINED_SECTION_ROWS_SQL = """
SELECT * FROM (SELECT *, CASE
  WHEN NOT coalesce(regexp_full_match(EPNumber, '[0-9]{7}'), false) THEN 'number'
  WHEN NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
       OR try_strptime(Date, '%Y-%m-%d') IS NULL THEN 'date'
  WHEN NOT coalesce(Lang IN ('en', 'de', 'fr'), false) THEN 'lang'
  WHEN NOT coalesce(Section IN ('TITLE', 'ABSTR', 'DESCR', 'CLAIM'), false) THEN 'section'
  WHEN Detail IS NULL OR Detail = '' THEN 'detail' END AS reason
FROM patent_sections) WHERE reason IS NOT NULL
"""

MARKUP_FREE_SQL = """
SELECT Entity, EPNumber, Lang, Section, regexp_replace(Detail, '<[^>\\n]*>', '', 'g') AS text FROM patent_sections
"""
