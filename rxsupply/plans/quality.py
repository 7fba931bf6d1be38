"""Data-quality and health checks over the base tables and the enriched table.

Each check returns a small tidy ``DataFrame``. Row-level checks are single aggregates (one
scan each); :func:`run_checks` evaluates the suite check by check, records a result for
every check, and carries on past a check that errors.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsupply import schemas
from rxsupply.functions.dates import DEFAULT_AS_OF, has_date_shape
from rxsupply.functions.numeric import percent
from rxsupply.functions.text import clean_key, is_blank
from rxsupply.plans.normalize import package_elements

log = logging.getLogger(__name__)


def join_coverage(e: DataFrame) -> DataFrame:
    """Rows, rows with a product, rows without, and the joined share in percent."""
    agg = e.agg(F.count(F.lit(1)).alias("total_rows"), F.count("product_ndc").alias("joined_rows"))
    return agg.select(
        F.lit("ndc_join_coverage").alias("metric"),
        F.col("total_rows").cast("bigint"),
        F.col("joined_rows").cast("bigint"),
        (F.col("total_rows") - F.col("joined_rows")).cast("bigint").alias("unjoined_rows"),
        percent("joined_rows", "total_rows", 2).alias("join_success_pct"),
    )


def _stack(agg: DataFrame, label: str, value: str, names: list[str]) -> DataFrame:
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias(label), F.col(n).cast("bigint").alias(value)) for n in names])).alias("s")
    ).select(f"s.{label}", f"s.{value}")


MISSING_COLUMNS = ("package_ndc", "company_name", "status")


def missing_values(e: DataFrame, columns=MISSING_COLUMNS) -> DataFrame:
    names = [f"missing_{c}" for c in columns]
    agg = e.agg(*[F.count_if(is_blank(c)).alias(n) for c, n in zip(columns, names)])
    return _stack(agg, "metric", "issue_count", names)


def duplicate_keys(e: DataFrame, key: str = "shortage_id", metric: str = "duplicate_shortage_ids") -> DataFrame:
    """Number of distinct key values that occur more than once (an id seen three times counts 1)."""
    repeated = e.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("duplicate_count")).select(
        F.lit(metric).alias("metric"), F.col("duplicate_count").cast("bigint")
    )


DATE_COLUMNS = ("initial_posting_date", "update_date")


def invalid_dates(e: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Texts of the wrong shape, and well-shaped texts that are impossible dates."""
    aggs, names = [], []
    for c in columns:
        n = f"invalid_{c}_dt"
        aggs.append(F.count_if(F.col(c).isNotNull() & (F.col(c) != "") & ~has_date_shape(c)).alias(n))
        names.append(n)
    for c in columns:
        n = f"unparseable_{c}_dt"
        aggs.append(F.count_if(F.col(c).isNotNull() & has_date_shape(c) & F.col(f"{c}_dt").isNull()).alias(n))
        names.append(n)
    return _stack(e.agg(*aggs), "metric", "invalid_count", names)


def status_summary(e: DataFrame) -> DataFrame:
    return (
        e.groupBy("status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("status_summary").alias("metric"), "status", "row_count")
        .orderBy(F.col("row_count").desc(), F.col("status"))
    )


def unmatched_sample(e: DataFrame, n: int = 15) -> DataFrame:
    return (
        e.where(F.col("product_ndc").isNull())
        .select("shortage_id", "package_ndc", "shortage_generic_name", "company_name", "status")
        .orderBy(F.col("shortage_id").desc())
        .limit(n)
    )


def non_empty_check(e: DataFrame, name: str = "shortages_with_ndc_status") -> DataFrame:
    return e.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("check_name"),
        F.when(F.col("row_count") > 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
        F.col("row_count").cast("bigint"),
    )


def freshness(e: DataFrame) -> DataFrame:
    """The latest parsed update date (a real date comparison, not text)."""
    return e.agg(F.max("update_date_dt").alias("most_recent_update")).select(
        F.lit("latest_update_date").alias("metric"), "most_recent_update"
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, as one union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: declared type, rows and NULL count; one aggregate per table."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}") for i, f in enumerate(fields)],
        )
        parts.append(
            agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.col("__rows").cast("bigint").alias("row_count"),
                                F.col(f"__n{i}").cast("bigint").alias("null_count"),
                            )
                            for i, f in enumerate(fields)
                        ]
                    )
                ).alias("p")
            ).select("p.*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_audit(ndc: DataFrame, notices: DataFrame) -> DataFrame:
    """Rows in, dropped for bad keys, dropped as repeated keys, and out, per cleaned base table."""

    def audit(name: str, keys: DataFrame, dedupe: bool) -> DataFrame:
        agg = keys.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(F.col("k").isNull()).alias("rows_bad_key"),
            F.count_distinct("k").alias("distinct_keys"),
        )
        good = F.col("rows_before") - F.col("rows_bad_key")
        repeated = (good - F.col("distinct_keys")) if dedupe else F.lit(0)
        return agg.select(
            F.lit(name).alias("table_name"),
            F.col("rows_before").cast("bigint"),
            F.col("rows_bad_key").cast("bigint"),
            repeated.cast("bigint").alias("rows_repeated_key"),
            (good - repeated).cast("bigint").alias("rows_after"),
        )

    products = audit("raw_ndc", ndc.select(clean_key("product_ndc").alias("k")), True)
    packages = audit("raw_ndc_packaging", package_elements(ndc).select(clean_key("package_ndc").alias("k")), True)
    shortages = audit("raw_drug_shortages", notices.select(clean_key("package_ndc").alias("k")), False)
    return products.unionByName(packages).unionByName(shortages)


def _violations(agg: DataFrame, table: str, rule: str, counts: dict[str, Column]) -> DataFrame:
    """One row per checked column of a one-row aggregate."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), n.cast("bigint").alias("violation_count")) for c, n in counts.items()]
    return agg.select(F.inline(F.array(*rows)))


def _bad_keys(tables: dict[str, DataFrame], table: str, key: str) -> DataFrame:
    bad = F.count_if(F.col(key).isNull()) + F.count(key) - F.count_distinct(key)
    return _violations(tables[table].agg(bad.alias("n")), table, "primary_key", {key: F.col("n")})


def _orphans(tables: dict[str, DataFrame], child: str, col: str, parent: str, parent_col: str, nullable: bool) -> DataFrame:
    keys = tables[parent].select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    # A NULL child value never matches, so the anti join keeps it; drop it where NULL is allowed.
    orphans = tables[child].select(F.col(col).alias("__fk")).join(keys, F.col("__fk") == F.col("__pk"), "left_anti")
    if nullable:
        orphans = orphans.where(F.col("__fk").isNotNull())
    return _violations(orphans.agg(F.count(F.lit(1)).alias("n")), child, "foreign_key", {col: F.col("n")})


def _too_long(tables: dict[str, DataFrame], table: str, limits: dict[str, int]) -> DataFrame:
    df = tables[table]
    counts = [(F.count_if(F.length(c) > n) if c in df.columns else F.max(F.lit(None))).alias(c) for c, n in limits.items()]
    return _violations(df.agg(*counts), table, "width", {c: F.col(c) for c in limits})


def constraint_rules(tables: dict[str, DataFrame]) -> list[tuple[list[str], Callable[[], DataFrame]]]:
    """The rules that apply to ``tables``: names (``table.column.rule``) and what counts their violations."""
    rules = []
    for table, key in schemas.PRIMARY_KEYS.items():
        if table in tables:
            rules.append(([f"{table}.{key}.primary_key"], partial(_bad_keys, tables, table, key)))
    for child, col, parent, parent_col, nullable in schemas.FOREIGN_KEYS:
        if child in tables and parent in tables:
            rules.append(([f"{child}.{col}.foreign_key"], partial(_orphans, tables, child, col, parent, parent_col, nullable)))
    for table in tables:
        limits = schemas.width_limits(table) if table in schemas.TABLES else {}
        if limits:
            rules.append(([f"{table}.{c}.width" for c in limits], partial(_too_long, tables, table, limits)))
    return rules


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, foreign-key and width violations of the published tables.

    A primary-key violation is a NULL key or a row whose key an earlier row already holds;
    a foreign-key violation is a child value absent from the parent (or NULL where the key
    is mandatory); a width violation is a value longer in characters than its limit (the count
    is NULL for a column that the table lacks).
    """
    return reduce(DataFrame.unionByName, [count() for _, count in constraint_rules(tables)])


def repeated_notices(notices: DataFrame) -> DataFrame:
    """Groups of two or more shortage-list records equal in every field but ``record_no``."""
    fields = [c for c in notices.columns if c != "record_no"]
    return (
        notices.groupBy(*fields)
        .agg(F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_record_no", "copies", "package_ndc", "company_name", "initial_posting_date")
    )


# ---------------------------------------------------------------- the suite


@dataclass(frozen=True)
class Threshold:
    """A check passes when ``value <op> limit`` holds (ops: ``>=``, ``<=``, ``==``).

    With ``share`` the limit is a percentage of the enriched table's rows.
    """

    op: str
    limit: float
    share: bool = False

    def passes(self, value: float | None, rows: int = 0) -> bool:
        if value is None:
            return False
        limit = self.limit
        if self.share:
            value, limit = 100 * value, limit * rows
        if self.op == ">=":
            return value >= limit
        if self.op == "<=":
            return value <= limit
        return value == limit


# Default thresholds by check name; anything not listed must be 0 (a violation count).
DEFAULT_THRESHOLDS = {
    "ndc_join_coverage": Threshold(">=", 80.0),
    "missing_package_ndc": Threshold("<=", 0),
    "missing_company_name": Threshold("<=", 10, share=True),
    "missing_status": Threshold("<=", 5, share=True),
    "duplicate_shortage_ids": Threshold("<=", 0),
    "invalid_initial_posting_date_dt": Threshold("<=", 25, share=True),
    "invalid_update_date_dt": Threshold("<=", 25, share=True),
    "unparseable_initial_posting_date_dt": Threshold("<=", 5, share=True),
    "unparseable_update_date_dt": Threshold("<=", 5, share=True),
    "shortages_with_ndc_status": Threshold(">=", 1),
    "latest_update_date": Threshold("<=", 400),
}
ZERO = Threshold("<=", 0)


def _suite(e: DataFrame, tables: dict[str, DataFrame], as_of) -> list[tuple[list[str], Callable[[], DataFrame]]]:
    """Check names with what computes them, as rows of (check_name, value)."""
    as_of = as_of or DEFAULT_AS_OF
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()

    def named(build: Callable[[], DataFrame], name: str | Column, value: str | Column) -> Callable[[], DataFrame]:
        return lambda: build().select(F.col(name).alias("check_name") if isinstance(name, str) else name.alias("check_name"), F.col(value).alias("value") if isinstance(value, str) else value.alias("value"))

    age = F.datediff(F.to_date(F.lit(as_of)), F.col("most_recent_update"))
    rule_name = F.concat_ws(".", "table_name", "column_name", "rule")
    return [
        (["ndc_join_coverage"], named(partial(join_coverage, e), "metric", "join_success_pct")),
        *(([f"missing_{c}"], named(partial(missing_values, e, (c,)), "metric", "issue_count")) for c in MISSING_COLUMNS),
        (["duplicate_shortage_ids"], named(partial(duplicate_keys, e), "metric", "duplicate_count")),
        *(([f"invalid_{c}_dt", f"unparseable_{c}_dt"], named(partial(invalid_dates, e, (c,)), "metric", "invalid_count")) for c in DATE_COLUMNS),
        (["shortages_with_ndc_status"], named(partial(non_empty_check, e), "check_name", "row_count")),
        (["latest_update_date"], named(partial(freshness, e), "metric", age)),
        *((names, named(count, rule_name, "violation_count")) for names, count in constraint_rules(tables)),
    ]


RESULT_SCHEMA = "check_name string, value double, result string"


def run_checks(spark: SparkSession, e: DataFrame, tables: dict[str, DataFrame], as_of=None, thresholds: dict[str, Threshold] | None = None) -> DataFrame:
    """Evaluate every check, record PASS/FAIL per check, and continue past errors.

    Each check is a small aggregate; its few result rows are brought back so that one check that
    can't run does not sink the others: it is recorded as failed, without a value. Inputs should
    be materialized by the caller so the checks do not recompute them.
    """
    limits = DEFAULT_THRESHOLDS | (thresholds or {})
    rows = e.count()
    results: list[tuple[str, float | None, str]] = []
    for names, build in _suite(e, tables, as_of):
        try:
            values = {row["check_name"]: row["value"] for row in build().collect()}
        except Exception as exc:  # a broken check is recorded as failed, the suite goes on
            log.warning("checks %s failed to run: %s", names, exc)
            values = {}
        for name in names:
            value = None if values.get(name) is None else float(values[name])
            results.append((name, value, "PASS" if limits.get(name, ZERO).passes(value, rows) else "FAIL"))
    return spark.createDataFrame(results, RESULT_SCHEMA)
