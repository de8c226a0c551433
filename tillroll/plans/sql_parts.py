"""Pieces of the reference SQL that state what each report returns.

The reference SQL is written for DuckDB over the input tables registered as
views under their names.  It is deliberately literal (per-window aggregates,
null-safe full outer joins, calendar joins) so that it checks the Spark plans
rather than repeating them.
"""

from __future__ import annotations

from tillroll.schema import KEYS, MEASURES

KEY_LIST = ", ".join(KEYS)


def trim_ws(x: str) -> str:
    """Remove surrounding ASCII white space."""
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def sales_date(x: str = "tanggal") -> str:
    head = f"regexp_extract({trim_ws(x)}, '(?s)^(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:[ T].*)?$', 1)"
    return f"CAST(TRY_STRPTIME(NULLIF({head}, ''), '%Y-%m-%d') AS DATE)"


def value(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+(\\.\\d{{1,4}})?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"


def top_level(path: str = "source_file", prefix: str = "sales_article_") -> str:
    return f"(strpos({path}, '/') = 0 AND starts_with({path}, '{prefix}') AND suffix({path}, '.csv'))"


def year_file(year: int, path: str = "source_file") -> str:
    return top_level(path, f"sales_article_{year % 100:02d}")


def typed_lines(where: str = top_level()) -> str:
    """Typed lines of article_sales: source_file, label, t (date), keys, values."""
    vals = ", ".join(f"{value(m)} AS {m}" for m in MEASURES)
    return (
        f"SELECT source_file, substr(source_file, 15, 2) AS label, {sales_date()} AS t, {KEY_LIST}, {vals} "
        f"FROM article_sales WHERE {where}"
    )


def sums(prefix: str = "", dtype: str = "DECIMAL(28,4)") -> str:
    return ", ".join(f"CAST(sum({prefix}{m}) AS {dtype}) AS {m}" for m in MEASURES)


def coalesced_keys(a: str, b: str) -> str:
    return ", ".join(f"coalesce({a}.{k}, {b}.{k}) AS {k}" for k in KEYS)


def null_safe_on(a: str, b: str, extra: tuple[str, ...] = ()) -> str:
    conds = [f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in (*extra, *KEYS)]
    return " AND ".join(conds)


def side_select(cur: str, prev: str) -> str:
    return ", ".join(f"{cur}.{m} AS {m}_cur, {prev}.{m} AS {m}_prev" for m in MEASURES)


def prior(d: str) -> str:
    """Same month and day a year earlier, 29 February becoming 28 February."""
    return f"CAST({d} - INTERVAL 1 YEAR AS DATE)"


def yy(d: str) -> str:
    return f"lpad(CAST(year({d}) % 100 AS VARCHAR), 2, '0')"


def calendar(start: str, end: str, name: str = "as_of") -> str:
    return (
        f"SELECT CAST(g AS DATE) AS {name} FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) s(g)"
    )


def comparison_sql(period: str, as_of: str, counts: bool = False) -> str:
    """One comparison as of a date, written as two aggregates and a full join."""
    lo = f"DATE_TRUNC('{'year' if period == 'ytd' else 'month'}', DATE '{as_of}')"
    y = int(as_of[:4])
    files = f"({year_file(y)} OR {year_file(y - 1)})"
    cnt = ", count(*) AS n" if counts else ""
    return f"""
WITH l AS ({typed_lines(files)}),
cur AS (SELECT {KEY_LIST}, {sums()}{cnt} FROM l
        WHERE t BETWEEN CAST({lo} AS DATE) AND DATE '{as_of}' GROUP BY ALL),
prev AS (SELECT {KEY_LIST}, {sums()}{cnt} FROM l
         WHERE t BETWEEN CAST({lo} - INTERVAL 1 YEAR AS DATE) AND {prior(f"DATE '{as_of}'")} GROUP BY ALL)
SELECT {coalesced_keys('c', 'p')}, {side_select('c', 'p')}{", c.n AS n_cur, p.n AS n_prev" if counts else ""}
FROM cur c FULL OUTER JOIN prev p ON {null_safe_on('c', 'p')}
"""


def backfill_sql(
    periods: tuple[str, ...], start: str, end: str, counts: bool = False, lines_where: str | None = None
) -> str:
    """Comparisons of every as-of date in [start, end] as a calendar join."""
    parts = []
    for period in periods:
        unit = "year" if period == "ytd" else "month"
        parts.append(
            f"""SELECT '{period}' AS period, as_of,
       CAST(DATE_TRUNC('{unit}', as_of) AS DATE) AS cur_lo, as_of AS cur_hi,
       CAST(DATE_TRUNC('{unit}', as_of) - INTERVAL 1 YEAR AS DATE) AS prev_lo, {prior('as_of')} AS prev_hi,
       {yy('as_of')} AS cur_label, lpad(CAST((year(as_of) - 1) % 100 AS VARCHAR), 2, '0') AS prev_label
FROM cal"""
        )
    bounds = " UNION ALL ".join(parts)
    cnt = ", count(*) AS n" if counts else ""
    return f"""
WITH cal AS ({calendar(start, end)}),
b AS ({bounds}),
l AS ({typed_lines(lines_where or top_level())}),
j AS (SELECT b.period, b.as_of, b.cur_lo, b.cur_hi, b.prev_lo, b.prev_hi, l.*
      FROM b JOIN l ON l.label IN (b.cur_label, b.prev_label)
      AND (l.t BETWEEN b.cur_lo AND b.cur_hi OR l.t BETWEEN b.prev_lo AND b.prev_hi)),
cur AS (SELECT period, as_of, {KEY_LIST}, {sums()}{cnt} FROM j WHERE t BETWEEN cur_lo AND cur_hi GROUP BY ALL),
prev AS (SELECT period, as_of, {KEY_LIST}, {sums()}{cnt} FROM j WHERE t BETWEEN prev_lo AND prev_hi GROUP BY ALL)
SELECT coalesce(c.period, p.period) AS period, coalesce(c.as_of, p.as_of) AS as_of,
       {coalesced_keys('c', 'p')}, {side_select('c', 'p')}{", coalesce(c.n, 0) AS n_cur, coalesce(p.n, 0) AS n_prev" if counts else ""}
FROM cur c FULL OUTER JOIN prev p ON c.period = p.period AND c.as_of = p.as_of AND {null_safe_on('c', 'p')}
"""
