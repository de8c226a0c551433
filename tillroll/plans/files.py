"""Reports on the delivered sales files: selection, reading, parsing and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import parse_sales_date
from tillroll.functions.measures import lenient_decimal
from tillroll.plans import sql_parts as sql
from tillroll.schema import DATE_TEXT, KEYS, MEASURES, NOTE, SALES_DATE, SOURCE_FILE, STANDARD_COLUMNS
from tillroll.sources import sales_files as sf

# A sales export named sales_article_YY_MMDD_<anything>.csv at the top level.
_DATED_FILE = r"^sales_article_(\d{2})_(\d{2})(\d{2})_.*\.csv$"


def year_file_selection(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Delivered files a run reads for one year."""
    return sf.year_files(tables.files(spark, root), year)


def sales_file_scan(spark: SparkSession, root: str, years=(2024, 2025), view: str = "sales_lines") -> DataFrame:
    """Raw text lines of the files of the given years, registered under ``view``."""
    return sf.scan(tables.lines(spark, root), tables.files(spark, root), years, view=view)


def union_by_name(spark: SparkSession, root: str, years=(2022, 2023)) -> DataFrame:
    """Each year's files read separately and stacked by column name."""
    return sf.union_years(tables.lines(spark, root), tables.files(spark, root), years)


def header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's header against the standard columns."""
    return sf.header_report(tables.files(spark, root))


def sales_load_job(spark: SparkSession, root: str, years=(2024, 2025), view: str = "sales_typed") -> DataFrame:
    """Typed lines of the files of the given years, after the header check."""
    return sf.load_typed(tables.lines(spark, root), tables.files(spark, root), years, view=view)


def sales_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date text and the date it names (NULL when unusable)."""
    texts = tables.lines(spark, root).select(DATE_TEXT).where(F.col(DATE_TEXT).isNotNull()).distinct()
    return texts.select(DATE_TEXT, parse_sales_date(DATE_TEXT).alias(SALES_DATE))


def lenient_measure_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct measure text and its exact value (NULL when unparsable)."""
    raw = tables.lines(spark, root)
    texts = raw.select(F.explode(F.array(*[F.col(m) for m in MEASURES])).alias("text"))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    return texts.select("text", lenient_decimal("text").alias("value"))


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, lines without a date, lines missing a value, date span."""
    typed = sf.typed(tables.lines(spark, root))
    no_value = F.lit(False)
    for m in MEASURES:
        no_value = no_value | F.col(m).isNull()
    return typed.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(SALES_DATE).isNull(), 1)).alias("n_no_date"),
        F.count(F.when(no_value, 1)).alias("n_no_value"),
        F.min(SALES_DATE).alias("min_date"),
        F.max(SALES_DATE).alias("max_date"),
    )


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dated export: lines dated before the file, and lines of another year."""
    raw = tables.lines(spark, root).select(SOURCE_FILE, DATE_TEXT)
    name = F.col(SOURCE_FILE)
    year = F.concat(F.lit("20"), F.regexp_extract(name, _DATED_FILE, 1))
    file_date = F.try_to_date(
        F.concat_ws("-", year, F.regexp_extract(name, _DATED_FILE, 2), F.regexp_extract(name, _DATED_FILE, 3)),
        "yyyy-MM-dd",
    )
    dated = raw.where(~name.contains("/") & name.rlike(_DATED_FILE)).select(
        SOURCE_FILE,
        file_date.alias("file_date"),
        parse_sales_date(DATE_TEXT).alias("d"),
        year.cast("int").alias("_year"),
    ).where(F.col("file_date").isNotNull())
    late = F.col("d") < F.col("file_date")
    return dated.groupBy(SOURCE_FILE, "file_date").agg(
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.year("d") != F.col("_year"), 1)).alias("n_wrong_year"),
        F.min(F.when(late, F.col("d"))).alias("first_late_date"),
    )


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines occurring more than once in a file, with their number of copies."""
    cols = [SOURCE_FILE, *STANDARD_COLUMNS, NOTE]
    # Most lines occur once, so counts taken before the shuffle would fill memory, spill and save nothing.
    counted = tables.lines(spark, root).repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.where(F.col("n_copies") >= 2)


def renamed_store_report(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose name text varies, with their names in code-point order."""
    pairs = (
        tables.lines(spark, root)
        .select("store_code", "store_desc")
        .where(F.col("store_code").isNotNull() & F.col("store_desc").isNotNull())
        .distinct()
    )
    per_store = pairs.groupBy("store_code").agg(
        F.array_sort(F.collect_list("store_desc")).alias("names"), F.count(F.lit(1)).alias("n_names")
    )
    return per_store.where(F.col("n_names") >= 2)


# Reference SQL (DuckDB) at the default parameters.

YEAR_FILE_SELECTION_SQL = f"SELECT file_path FROM sales_files WHERE {sql.year_file(2024, 'file_path')}"

_RAW_COLS = ", ".join([SOURCE_FILE, DATE_TEXT, *KEYS, *MEASURES])

SALES_FILE_SCAN_SQL = (
    f"SELECT {_RAW_COLS} FROM article_sales WHERE {sql.year_file(2024)} OR {sql.year_file(2025)}"
)

UNION_BY_NAME_SQL = f"""
SELECT a.{SOURCE_FILE}, {", ".join("a." + c for c in STANDARD_COLUMNS)},
       CASE WHEN list_contains(string_split(f.header, ','), 'note') THEN a.note END AS note
FROM article_sales a JOIN sales_files f ON a.source_file = f.file_path
WHERE {sql.year_file(2022, 'a.source_file')} OR {sql.year_file(2023, 'a.source_file')}
"""

_STD = "[" + ", ".join(f"'{c}'" for c in STANDARD_COLUMNS) + "]"
_REQ = "[" + ", ".join(f"'{c}'" for c in STANDARD_COLUMNS if c not in ("article_code", "article_desc")) + "]"

HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT file_path, starts_with(header, chr(65279)) AS has_bom,
         string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, ',') AS names
  FROM sales_files)
SELECT file_path, has_bom,
       list_filter({_REQ}, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains({_STD}, x)) AS extra,
       list_transform(list_filter({_STD}, lambda x: list_contains(names, x)), lambda x: list_position(names, x))
         = list_sort(list_transform(list_filter({_STD}, lambda x: list_contains(names, x)), lambda x: list_position(names, x)))
         AS in_order
FROM h
"""

_TYPED_COLS = ", ".join([f"{sql.sales_date()} AS sales_date", *KEYS, *[f"{sql.value(m)} AS {m}" for m in MEASURES]])

SALES_LOAD_JOB_SQL = (
    f"SELECT source_file, {_TYPED_COLS} FROM article_sales WHERE {sql.year_file(2024)} OR {sql.year_file(2025)}"
)

SALES_DATE_PARSE_SQL = (
    f"SELECT DISTINCT tanggal, {sql.sales_date()} AS sales_date FROM article_sales WHERE tanggal IS NOT NULL"
)

LENIENT_MEASURE_CAST_SQL = f"""
SELECT text, {sql.value('text')} AS value FROM (
  SELECT DISTINCT text FROM (
    {" UNION ALL ".join(f"SELECT {m} AS text FROM article_sales" for m in MEASURES)}
  ) WHERE text IS NOT NULL)
"""

FILE_LOAD_AUDIT_SQL = f"""
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE t IS NULL) AS n_no_date,
       count(*) FILTER (WHERE {" OR ".join(f"{m} IS NULL" for m in MEASURES)}) AS n_no_value,
       min(t) AS min_date, max(t) AS max_date
FROM ({sql.typed_lines("true")}) GROUP BY source_file
"""

LATE_ROW_REPORT_SQL = f"""
WITH f AS (
  SELECT source_file, {sql.sales_date()} AS d,
         CAST(TRY_STRPTIME('20' || regexp_extract(source_file, '{_DATED_FILE}', 1) || '-' ||
              regexp_extract(source_file, '{_DATED_FILE}', 2) || '-' ||
              regexp_extract(source_file, '{_DATED_FILE}', 3), '%Y-%m-%d') AS DATE) AS file_date,
         CAST('20' || regexp_extract(source_file, '{_DATED_FILE}', 1) AS INTEGER) AS y
  FROM article_sales
  WHERE strpos(source_file, '/') = 0 AND regexp_matches(source_file, '{_DATED_FILE}'))
SELECT source_file, file_date,
       count(*) FILTER (WHERE d < file_date) AS n_late,
       count(*) FILTER (WHERE year(d) <> y) AS n_wrong_year,
       min(d) FILTER (WHERE d < file_date) AS first_late_date
FROM f WHERE file_date IS NOT NULL GROUP BY source_file, file_date
"""

_ALL = ", ".join([SOURCE_FILE, *STANDARD_COLUMNS, NOTE])

DUPLICATE_ROW_REPORT_SQL = f"SELECT {_ALL}, count(*) AS n_copies FROM article_sales GROUP BY ALL HAVING count(*) >= 2"

RENAMED_STORE_REPORT_SQL = """
SELECT store_code, list_sort(list(store_desc)) AS names, count(*) AS n_names
FROM (SELECT DISTINCT store_code, store_desc FROM article_sales
      WHERE store_code IS NOT NULL AND store_desc IS NOT NULL)
GROUP BY store_code HAVING count(*) >= 2
"""
