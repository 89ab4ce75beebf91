"""Data-quality checks over the raw, staging and mart layers.

Every check yields rows of ``check_name, failed_count, actual_value,
expected_condition``. The checks are parameterised by table and column,
and the standard suite of 39 is a list of such parameters.

Evaluation is shaped for large tables:

* one aggregation per table computes every count the suite needs for it
  (raw rows, staged rows, NULL keys, distinct keys, negative amounts), by
  aggregating the raw and staged rows together in a single pass instead
  of one scan per check;
* referential checks are ``left_anti`` joins, counted in place;
* single-row aggregates are turned into check rows with ``inline`` and
  stacked with ``unionByName``, so no check is computed on the driver and
  no cross join is needed.

``count_if`` gives 0 on empty input, so every check yields its row even
when a table is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.aggregates import SUM_TYPE
from orderlake.functions.casts import sql_name, sql_string
from orderlake.operators.sales import delivered_pairs
from orderlake.operators.staging import over_staged

CHECK_COLUMNS = ("check_name", "failed_count", "actual_value", "expected_condition")
RESULT_COLUMNS = CHECK_COLUMNS + ("status",)
PASS, FAIL = "PASS", "FAIL"

# The standard suite, as parameters. Table names are entity names; the
# staged table of entity t is stg_t.
NOT_NULL_KEYS: tuple[tuple[str, str], ...] = (
    ("orders", "order_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("products", "product_id"),
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
)
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("orders", "order_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)
# (entity, key columns, name used in the check name)
COMPOSITE_KEYS: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("order_items", ("order_id", "order_item_id"), "order_item_key"),
)
# Extra composite key check outside the standard suite.
PAYMENT_KEY: tuple[str, tuple[str, ...], str] = (
    "payments",
    ("order_id", "payment_sequential"),
    "payment_key",
)
# (child, key, parent)
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("orders", "customer_id", "customers"),
    ("payments", "order_id", "orders"),
)
# (check name, entity, column)
NON_NEGATIVE: tuple[tuple[str, str, str], ...] = (
    ("value_check.negative_order_item_price", "order_items", "price"),
    ("value_check.negative_freight_value", "order_items", "freight_value"),
    ("value_check.negative_payment_value", "payments", "payment_value"),
)
TOTALS_TOLERANCE = "0.01"


def check_row(name: str, failed: str, actual: str, expected: str) -> str:
    """SQL struct of one check row; arguments are SQL expressions."""
    return (
        f"named_struct('check_name', {name}, 'failed_count', CAST({failed} AS BIGINT), "
        f"'actual_value', CAST({actual} AS STRING), 'expected_condition', {expected})"
    )


def emit(one_row: DataFrame, rows: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one check row per SQL struct in ``rows``."""
    return one_row.selectExpr(f"inline(array({', '.join(rows)}))")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _flag(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def _text(n: str) -> str:
    return f"CAST({n} AS STRING)"


@dataclass(frozen=True)
class TableMetrics:
    """What the suite measures on one entity's raw and staged tables."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    composite: tuple[tuple[str, ...], ...] = ()
    negative: tuple[str, ...] = ()


def _metric(kind: str, *cols: str) -> str:
    return "__".join((kind,) + cols)


def profile(raw: DataFrame | None, staged: DataFrame | None, metrics: TableMetrics) -> DataFrame:
    """One row of counts over the raw and staged rows of an entity.

    Raw and staged rows are stacked and aggregated together, so both
    layers are read in one pass: ``raw_rows`` and ``staged_rows`` count
    each side, the other counts look at staged rows only.
    """
    parts = []
    fields = list(staged.schema.fields) if staged is not None else []
    if raw is not None:
        parts.append(
            raw.selectExpr(
                "TRUE AS _raw",
                *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {sql_name(f.name)}" for f in fields],
            )
        )
    if staged is not None:
        parts.append(staged.selectExpr("FALSE AS _raw", *[sql_name(f.name) for f in fields]))
    rows = union_all(parts)
    aggs = ["count_if(_raw) AS raw_rows", "count_if(NOT _raw) AS staged_rows"]
    aggs += [f"count_if(NOT _raw AND {sql_name(c)} IS NULL) AS {_metric('null', c)}" for c in metrics.not_null]
    aggs += [f"count(DISTINCT {sql_name(c)}) AS {_metric('distinct', c)}" for c in metrics.unique]
    aggs += [
        f"count(DISTINCT CASE WHEN NOT _raw THEN struct({', '.join(sql_name(c) for c in cols)}) END) "
        f"AS {_metric('distinct', *cols)}"
        for cols in metrics.composite
    ]
    aggs += [f"count_if({sql_name(c)} < 0) AS {_metric('negative', c)}" for c in metrics.negative]
    return rows.selectExpr(*aggs)


# Check-row builders over a profile row; ``prefix`` selects one table's
# columns when several tables' counts share a row.
def _col(prefix: str, name: str) -> str:
    return sql_name(prefix + name)


def not_empty_row(layer: str, entity: str, count: str) -> str:
    return check_row(
        sql_string(f"{layer}.{entity}_not_empty"),
        _flag(f"{count} = 0"),
        count,
        sql_string(f"{layer}.{entity} row count > 0"),
    )


def row_count_row(entity: str, prefix: str = "") -> str:
    raw, staged = _col(prefix, "raw_rows"), _col(prefix, "staged_rows")
    return check_row(
        sql_string(f"row_count.raw_{entity}_vs_staging_{entity}"),
        f"abs({raw} - {staged})",
        f"concat('raw=', {_text(raw)}, ', staging=', {_text(staged)})",
        sql_string(f"raw.{entity} count = staging.stg_{entity} count"),
    )


def not_null_row(entity: str, column: str, prefix: str = "") -> str:
    n = _col(prefix, _metric("null", column))
    return check_row(
        sql_string(f"null_check.stg_{entity}_{column}"),
        n,
        n,
        sql_string(f"staging.stg_{entity}.{column} IS NOT NULL"),
    )


def unique_row(entity: str, cols: tuple[str, ...], key_name: str | None = None, prefix: str = "") -> str:
    total, distinct = _col(prefix, "staged_rows"), _col(prefix, _metric("distinct", *cols))
    return check_row(
        sql_string(f"duplicate_check.stg_{entity}_{key_name or cols[0]}"),
        f"{total} - {distinct}",
        f"concat('total=', {_text(total)}, ', distinct=', {_text(distinct)})",
        sql_string(f"{' + '.join(cols)} should be unique in staging.stg_{entity}"),
    )


def non_negative_row(name: str, entity: str, column: str, prefix: str = "") -> str:
    n = _col(prefix, _metric("negative", column))
    return check_row(sql_string(name), n, n, sql_string(f"staging.stg_{entity}.{column} >= 0"))


def reference_row(child: str, key: str, parent: str, count: str) -> str:
    return check_row(
        sql_string(f"referential_check.{child}_{key}_exists_in_{parent}"),
        count,
        count,
        sql_string(f"Every {child}.{key} should exist in {parent}"),
    )


def totals_row(s: str, m: str, tolerance: str = TOTALS_TOLERANCE) -> str:
    """Reconciliation row from two SQL sums; a NULL sum prints as 0."""
    return check_row(
        sql_string("reconciliation.staging_sales_vs_mart_daily_sales"),
        _flag(f"abs(coalesce({s}, 0) - coalesce({m}, 0)) > CAST({sql_string(tolerance)} AS DECIMAL(10,2))"),
        f"concat('staging_total=', coalesce(CAST({s} AS STRING), '0'), "
        f"', mart_total=', coalesce(CAST({m} AS STRING), '0'))",
        sql_string("Delivered order item sales total should match mart.daily_sales total_sales"),
    )


def table_rows(entity: str, prefix: str = "") -> list[str]:
    """The suite's check rows computed from one table's counts, in suite order."""
    rows = [not_empty_row(S.RAW, entity, _col(prefix, "raw_rows")), row_count_row(entity, prefix)]
    rows += [not_null_row(t, c, prefix) for t, c in NOT_NULL_KEYS if t == entity]
    rows += [unique_row(t, (c,), None, prefix) for t, c in UNIQUE_KEYS if t == entity]
    rows += [unique_row(t, cols, name, prefix) for t, cols, name in COMPOSITE_KEYS if t == entity]
    rows += [non_negative_row(n, t, c, prefix) for n, t, c in NON_NEGATIVE if t == entity]
    return rows


def suite_metrics() -> dict[str, TableMetrics]:
    """Per-entity measurements needed by the standard suite."""
    m: dict[str, dict[str, list]] = {t: {"not_null": [], "unique": [], "composite": [], "negative": []} for t in S.TABLES}
    for t, c in NOT_NULL_KEYS:
        m[t]["not_null"].append(c)
    for t, c in UNIQUE_KEYS:
        m[t]["unique"].append(c)
    for t, cols, _ in COMPOSITE_KEYS:
        m[t]["composite"].append(cols)
    for _, t, c in NON_NEGATIVE:
        m[t]["negative"].append(c)
    return {t: TableMetrics(*(tuple(v[k]) for k in ("not_null", "unique", "composite", "negative"))) for t, v in m.items()}


def reference_orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key has no parent row; a NULL key is an orphan."""
    p = parent.selectExpr(f"{sql_name(parent_key or key)} AS {sql_name(key)}")
    return child.join(p, key, "left_anti")


def check_references(staged: dict[str, DataFrame], refs=REFERENCES) -> DataFrame:
    """Orphan child rows per (child, key, parent), counted as rows, not keys."""
    frames = []
    for child, key, parent in refs:
        orphans = reference_orphans(staged[child].select(key), key, staged[parent])
        frames.append(emit(orphans.selectExpr("count(*) AS n"), [reference_row(child, key, parent, "n")]))
    return union_all(frames)


def totals_row_frame(
    orders: DataFrame,
    items: DataFrame,
    daily: DataFrame,
    tolerance: str = TOTALS_TOLERANCE,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Reconcile delivered item sales (all delivered pairs) with the daily mart total.

    Both sums come from one aggregation over the stacked sides; a missing
    sum prints as 0, others with their two places. ``pairs`` reuses an
    already joined set of delivered pairs.
    """
    pairs = (pairs if pairs is not None else delivered_pairs(orders, items)).selectExpr(
        f"CAST(price AS {SUM_TYPE}) AS s", f"CAST(NULL AS {SUM_TYPE}) AS m"
    )
    mart = daily.selectExpr(f"CAST(NULL AS {SUM_TYPE}) AS s", f"CAST(total_sales AS {SUM_TYPE}) AS m")
    sums = pairs.unionByName(mart).selectExpr("round(sum(s), 2) AS s", "round(sum(m), 2) AS m")
    return emit(sums, [totals_row("s", "m", tolerance)])


def mart_not_empty(name: str, mart: DataFrame) -> DataFrame:
    return emit(mart.selectExpr("count(*) AS n"), [not_empty_row(S.MART, name, "n")])


class Suite:
    """Builds the standard checks over given raw, staged and mart frames."""

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        staged: Mapping[str, DataFrame],
        marts: Mapping[str, DataFrame],
        pairs: DataFrame | Callable[[], DataFrame] | None = None,
    ):
        self.raw, self.staged, self.marts = raw, staged, marts
        self._pairs = pairs
        self._metrics = suite_metrics()
        self._profiles: dict[str, DataFrame] = {}

    @property
    def pairs(self) -> DataFrame | None:
        """Shared delivered pairs, built on first use when given as a factory."""
        if callable(self._pairs):
            self._pairs = self._pairs()
        return self._pairs

    def profile(self, entity: str) -> DataFrame:
        if entity not in self._profiles:
            self._profiles[entity] = profile(
                self.raw.get(entity), self.staged.get(entity), self._metrics[entity]
            )
        return self._profiles[entity]

    def not_empty(self) -> DataFrame:
        counts = {t: self.raw[t].agg(F.count(F.lit(1)).alias("raw_rows")) for t in S.TABLES}
        frames = [emit(counts[t], [not_empty_row(S.RAW, t, "raw_rows")]) for t in S.TABLES]
        frames += [mart_not_empty(m, self.marts[m]) for m in S.MARTS]
        return union_all(frames)

    def row_count(self) -> DataFrame:
        return union_all([emit(self.profile(t), [row_count_row(t)]) for t in S.TABLES])

    def not_null(self) -> DataFrame:
        return union_all([emit(self.profile(t), [not_null_row(t, c)]) for t, c in NOT_NULL_KEYS])

    def unique(self) -> DataFrame:
        return union_all([emit(self.profile(t), [unique_row(t, (c,))]) for t, c in UNIQUE_KEYS])

    def unique_composite(self) -> DataFrame:
        return union_all([emit(self.profile(t), [unique_row(t, cols, name)]) for t, cols, name in COMPOSITE_KEYS])

    def references(self) -> DataFrame:
        return check_references(self.staged)

    def non_negative(self) -> DataFrame:
        return union_all([emit(self.profile(t), [non_negative_row(n, t, c)]) for n, t, c in NON_NEGATIVE])

    def totals(self) -> DataFrame:
        return totals_row_frame(
            self.staged["orders"], self.staged["order_items"], self.marts["daily_sales"], pairs=self.pairs
        )

    def results(self) -> DataFrame:
        """All 39 checks with ``status``.

        Check rows of the same table come from the same profile row, so each
        table is aggregated once however many checks read it.
        """
        frames = [emit(self.profile(t), table_rows(t)) for t in S.TABLES]
        frames.append(self.references())
        frames += [mart_not_empty(m, self.marts[m]) for m in S.MARTS]
        frames.append(self.totals())
        return with_status(union_all(frames))


def payment_key_check(staged_payments: DataFrame) -> DataFrame:
    """Surplus staged payment rows on (order_id, payment_sequential)."""
    entity, cols, name = PAYMENT_KEY
    prof = profile(None, staged_payments, TableMetrics(composite=(cols,)))
    return emit(prof, [unique_row(entity, cols, name)])


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status`` last: PASS when nothing failed, else FAIL."""
    return results.selectExpr(
        *CHECK_COLUMNS, f"CASE WHEN failed_count = 0 THEN '{PASS}' ELSE '{FAIL}' END AS status"
    )


def _sorted_small(df: DataFrame, *order) -> DataFrame:
    # The suite has a fixed number of checks, so its reports fit one task.
    from orderlake.operators.sales import sorted_small

    return sorted_small(df, *order)


def quality_report(results: DataFrame) -> DataFrame:
    """All checks with status second, failures first, then by name (binary order)."""
    return _sorted_small(
        results.select("check_name", "status", "failed_count", "actual_value", "expected_condition"),
        F.when(F.col("status") == FAIL, 0).otherwise(1),
        "check_name",
    )


def quality_status_summary(results: DataFrame) -> DataFrame:
    """Number of checks per status that occurs."""
    return _sorted_small(results.groupBy("status").agg(F.count(F.lit(1)).alias("check_count")), "status")


def quality_failures(results: DataFrame) -> DataFrame:
    """Failed checks by name, without the status column."""
    return _sorted_small(results.where(F.col("status") == FAIL).select(*CHECK_COLUMNS), "check_name")


def standard_suite(
    raw: Mapping[str, DataFrame],
    staged: Mapping[str, DataFrame],
    pairs: Callable[[], DataFrame] | None = None,
) -> Suite:
    """The standard suite with the four marts built from ``staged`` when first needed.

    ``pairs`` builds the delivered item pairs (with purchase time) that the
    item marts and the reconciliation then share; it is called at most once.
    """
    from orderlake.operators.sales import build_marts

    suite = Suite(raw, staged, {}, pairs)
    suite.marts = _Lazy(S.MARTS, lambda name: build_marts(staged, only=name, pairs=suite.pairs)[name])
    return suite


class _Lazy(Mapping):
    """Read-only mapping that builds each frame on first access."""

    def __init__(self, names: tuple[str, ...], build):
        self._names, self._build, self._built = names, build, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)



# DuckDB statements of the standard checks, over the raw tables and the staging CTEs.
def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _check_sql(name: str, failed: str, actual: str, expected: str, source: str) -> str:
    return (
        f"SELECT {_q(name)} AS check_name, CAST({failed} AS BIGINT) AS failed_count, "
        f"CAST({actual} AS VARCHAR) AS actual_value, {_q(expected)} AS expected_condition FROM {source}"
    )


def _mart_sources_sql() -> str:
    return f""",
mart_counts AS (
  SELECT (SELECT count(*) FROM daily) AS daily_sales,
    (SELECT count(*) FROM (SELECT seller_id FROM pairs GROUP BY 1)) AS seller_order_summary,
    (SELECT count(*) FROM (SELECT category FROM labelled GROUP BY 1)) AS category_sales_summary,
    (SELECT count(*) FROM (SELECT p.payment_type FROM stg_payments p JOIN stg_orders o ON p.order_id = o.order_id
       WHERE o.order_status = 'delivered' GROUP BY 1)) AS payment_type_summary)
"""


def _not_empty_sql() -> list[str]:
    out = []
    for t in S.TABLES:
        n = f"(SELECT count(*) FROM raw_{t})"
        out.append(_check_sql(f"raw.{t}_not_empty", f"CASE WHEN {n} = 0 THEN 1 ELSE 0 END", n, f"raw.{t} row count > 0", "(SELECT 1)"))
    for m in S.MARTS:
        out.append(
            _check_sql(f"mart.{m}_not_empty", f"CASE WHEN {m} = 0 THEN 1 ELSE 0 END", m, f"mart.{m} row count > 0", "mart_counts")
        )
    return out


def _row_count_sql() -> list[str]:
    out = []
    for t in S.TABLES:
        r, s = f"(SELECT count(*) FROM raw_{t})", f"(SELECT count(*) FROM stg_{t})"
        out.append(
            _check_sql(
                f"row_count.raw_{t}_vs_staging_{t}",
                f"abs({r} - {s})",
                f"'raw=' || {r} || ', staging=' || {s}",
                f"raw.{t} count = staging.stg_{t} count",
                "(SELECT 1)",
            )
        )
    return out


def _not_null_sql() -> list[str]:
    return [
        _check_sql(
            f"null_check.stg_{t}_{c}",
            f"count(*) FILTER (WHERE {c} IS NULL)",
            f"count(*) FILTER (WHERE {c} IS NULL)",
            f"staging.stg_{t}.{c} IS NOT NULL",
            f"stg_{t}",
        )
        for t, c in NOT_NULL_KEYS
    ]


def _unique_sql(t: str, cols: tuple[str, ...], key_name: str) -> str:
    distinct = f"count(DISTINCT {cols[0]})" if len(cols) == 1 else (
        "count(DISTINCT struct_pack(" + ", ".join(f"{c} := {c}" for c in cols) + "))"
    )
    return _check_sql(
        f"duplicate_check.stg_{t}_{key_name}",
        f"count(*) - {distinct}",
        f"'total=' || count(*) || ', distinct=' || {distinct}",
        f"{' + '.join(cols)} should be unique in staging.stg_{t}",
        f"stg_{t}",
    )


def _references_sql() -> list[str]:
    out = []
    for child, key, parent in REFERENCES:
        n = f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stg_{parent} p WHERE p.{key} = c.{key}))"
        out.append(
            _check_sql(
                f"referential_check.{child}_{key}_exists_in_{parent}",
                n,
                n,
                f"Every {child}.{key} should exist in {parent}",
                f"stg_{child} c",
            )
        )
    return out


def _non_negative_sql() -> list[str]:
    return [
        _check_sql(name, f"count(*) FILTER (WHERE {c} < 0)", f"count(*) FILTER (WHERE {c} < 0)", f"staging.stg_{t}.{c} >= 0", f"stg_{t}")
        for name, t, c in NON_NEGATIVE
    ]


def _totals_sql() -> str:
    s = "(SELECT round(sum(price), 2) FROM pairs)"
    m = "(SELECT round(sum(total_sales), 2) FROM daily)"
    return _check_sql(
        "reconciliation.staging_sales_vs_mart_daily_sales",
        f"CASE WHEN abs(coalesce({s}, 0) - coalesce({m}, 0)) > 0.01 THEN 1 ELSE 0 END",
        f"'staging_total=' || coalesce(CAST({s} AS VARCHAR), '0') || ', mart_total=' || coalesce(CAST({m} AS VARCHAR), '0')",
        "Delivered order item sales total should match mart.daily_sales total_sales",
        "(SELECT 1)",
    )


def _union_sql(parts: list[str]) -> str:
    return over_staged(_mart_sources_sql() + "\n" + "\nUNION ALL\n".join(parts))


CHECK_NOT_EMPTY_SQL = _union_sql(_not_empty_sql())
CHECK_ROW_COUNT_SQL = _union_sql(_row_count_sql())
CHECK_NOT_NULL_SQL = _union_sql(_not_null_sql())
CHECK_UNIQUE_SQL = _union_sql([_unique_sql(t, (c,), c) for t, c in UNIQUE_KEYS])
CHECK_UNIQUE_COMPOSITE_SQL = _union_sql([_unique_sql(t, cols, name) for t, cols, name in COMPOSITE_KEYS])
CHECK_REFERENCES_SQL = _union_sql(_references_sql())
CHECK_NON_NEGATIVE_SQL = _union_sql(_non_negative_sql())
CHECK_TOTALS_SQL = _union_sql([_totals_sql()])
CHECK_PAYMENT_KEY_SQL = _union_sql([_unique_sql(PAYMENT_KEY[0], PAYMENT_KEY[1], PAYMENT_KEY[2])])

_ALL_CHECKS_SQL = (
    _not_empty_sql()
    + _row_count_sql()
    + _not_null_sql()
    + [_unique_sql(t, (c,), c) for t, c in UNIQUE_KEYS]
    + [_unique_sql(t, cols, name) for t, cols, name in COMPOSITE_KEYS]
    + _references_sql()
    + _non_negative_sql()
    + [_totals_sql()]
)
_RESULTS_CTE = "results AS (SELECT *, CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (" + (
    "\nUNION ALL\n".join(_ALL_CHECKS_SQL)
) + "))"

QUALITY_RESULTS_SQL = over_staged(_mart_sources_sql() + ", " + _RESULTS_CTE + " SELECT * FROM results")
QUALITY_STATUS_SUMMARY_SQL = over_staged(
    _mart_sources_sql() + ", " + _RESULTS_CTE
    + " SELECT status, CAST(count(*) AS BIGINT) AS check_count FROM results GROUP BY 1 ORDER BY 1"
)
QUALITY_FAILURES_SQL = over_staged(
    _mart_sources_sql() + ", " + _RESULTS_CTE
    + " SELECT check_name, failed_count, actual_value, expected_condition FROM results"
    + " WHERE status = 'FAIL' ORDER BY check_name"
)
