"""The 39 checks maintained batch by batch instead of recomputed.

Every count the suite reports can be carried forward from the previous
batch by adding what the new batch changes:

* raw and staged row counts, NULL keys and negative amounts add up over
  the new rows;
* a distinct key count grows by the new rows' keys that no earlier staged
  row holds;
* an orphan count grows by new child rows whose key no parent has, and
  shrinks by earlier child rows whose key a new parent row now covers;
* the delivered sales total grows by new items paired with any delivered
  order row and by earlier items paired with new delivered order rows.

These sums are kept as (metric, value) rows, one set per batch. Mart row
counts and the mart's sales total are read from the mart snapshots, which
the store keeps current anyway. Each batch therefore touches the new rows
and the earlier rows that share a key with them, not the whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.casts import sql_name, sql_string
from orderlake.operators import quality as Q
from orderlake.operators.sales import delivered_orders

VALUE_TYPE = "decimal(38,2)"


def _prefix(table: str) -> str:
    return f"{table}__"


def _orphans(child: str, key: str, parent: str) -> str:
    return f"orphans__{child}__{key}__{parent}"


def additive_metrics() -> list[str]:
    """Names of the counters carried from batch to batch."""
    names = []
    for t, m in Q.suite_metrics().items():
        names += [_prefix(t) + "raw_rows", _prefix(t) + "staged_rows"]
        names += [_prefix(t) + Q._metric("null", c) for c in m.not_null]
        names += [_prefix(t) + Q._metric("distinct", c) for c in m.unique]
        names += [_prefix(t) + Q._metric("distinct", *cols) for cols in m.composite]
        names += [_prefix(t) + Q._metric("negative", c) for c in m.negative]
    names += [_orphans(*r) for r in Q.REFERENCES]
    names += ["sales__priced_pairs", "sales__total"]
    return names


def _long(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named values into (metric, value) rows."""
    pairs = ", ".join(f"named_struct('metric', {sql_string(n)}, 'value', CAST({sql_name(n)} AS {VALUE_TYPE}))" for n in names)
    return one_row.selectExpr(f"inline(array({pairs}))")


def narrow(history: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """History rows whose ``column`` value occurs in ``batch`` (NULL matching NULL).

    The batch side is small, so the semi-join filters the history where it
    is read and only matching rows reach a shuffle.
    """
    keys = batch.select(F.col(column).alias("_narrow")).distinct()
    return history.join(keys, history[column].eqNullSafe(keys["_narrow"]), "left_semi")


def _new_keys(new: DataFrame, old: DataFrame, cols: tuple[str, ...], skip_null: bool) -> DataFrame:
    """Distinct key tuples of ``new`` held by no row of ``old`` (NULLs equal)."""
    keys = new.select(*cols).distinct()
    if skip_null:
        keys = keys.where(F.col(cols[0]).isNotNull())
    old = narrow(old.select(*cols), keys, cols[0])
    cond = reduce(lambda a, b: a & b, [keys[c].eqNullSafe(old[c]) for c in cols])
    return keys.join(old, cond, "left_anti")


def table_deltas(table: str, new_raw: DataFrame, new_st: DataFrame, old_st: DataFrame) -> list[DataFrame]:
    """(metric, value) rows added by one table's new raw and staged rows."""
    m = Q.suite_metrics()[table]
    p = _prefix(table)
    counts = [f"count_if(NOT _raw AND {sql_name(c)} IS NULL) AS `{p}{Q._metric('null', c)}`" for c in m.not_null]
    counts += [f"count_if({sql_name(c)} < 0) AS `{p}{Q._metric('negative', c)}`" for c in m.negative]
    fields = list(new_st.schema.fields)
    stacked = new_raw.selectExpr(
        "TRUE AS _raw", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {sql_name(f.name)}" for f in fields]
    ).unionByName(new_st.selectExpr("FALSE AS _raw", *[sql_name(f.name) for f in fields]))
    row = stacked.selectExpr(f"count_if(_raw) AS `{p}raw_rows`", f"count_if(NOT _raw) AS `{p}staged_rows`", *counts)
    names = [p + "raw_rows", p + "staged_rows"]
    names += [p + Q._metric("null", c) for c in m.not_null] + [p + Q._metric("negative", c) for c in m.negative]
    out = [_long(row, names)]
    for c in m.unique:
        name = p + Q._metric("distinct", c)
        out.append(_long(_new_keys(new_st, old_st, (c,), True).selectExpr(f"count(*) AS `{name}`"), [name]))
    for cols in m.composite:
        name = p + Q._metric("distinct", *cols)
        out.append(_long(_new_keys(new_st, old_st, cols, False).selectExpr(f"count(*) AS `{name}`"), [name]))
    return out


def reference_delta(child: str, key: str, parent: str, new_st: dict, old_st: dict, all_st: dict) -> DataFrame:
    """Change in orphan child rows for one (child, key, parent) reference."""
    parents_now = narrow(all_st[parent].select(key), new_st[child], key).select(F.col(key).alias("_k"))
    new_orphans = new_st[child].join(parents_now, new_st[child][key] == parents_now["_k"], "left_anti")
    covered = new_st[parent].select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    old_parents = narrow(old_st[parent].select(key), new_st[parent], key).select(F.col(key).alias("_o"))
    covered = covered.join(old_parents, F.col("_k") == F.col("_o"), "left_anti")
    fixed = old_st[child].join(covered, old_st[child][key] == covered["_k"], "left_semi")
    name = _orphans(child, key, parent)
    added = new_orphans.selectExpr(f"count(*) AS `{name}`")
    removed = fixed.selectExpr(f"-count(*) AS `{name}`")
    return _long(added, [name]).unionByName(_long(removed, [name]))


def sales_delta(new_st: dict, old_st: dict, all_st: dict) -> DataFrame:
    """Delivered sales added by new items (with any order) and new orders (with earlier items)."""
    new_items = new_st["order_items"].select("order_id", "price")
    new_delivered = delivered_orders(new_st["orders"]).select("order_id")
    all_delivered = narrow(delivered_orders(all_st["orders"]).select("order_id"), new_items, "order_id")
    old_items = narrow(old_st["order_items"].select("order_id", "price"), new_delivered, "order_id")
    pairs = new_items.join(all_delivered, "order_id").unionByName(old_items.join(new_delivered, "order_id"))
    row = pairs.selectExpr("count(price) AS sales__priced_pairs", f"CAST(sum(price) AS {VALUE_TYPE}) AS sales__total")
    return _long(row, ["sales__priced_pairs", "sales__total"])


def fold(previous: DataFrame | None, deltas: list[DataFrame]) -> DataFrame:
    """Counters after a batch: previous values plus this batch's changes."""
    frames = ([previous] if previous is not None else []) + deltas
    stacked = reduce(DataFrame.unionByName, frames)
    return stacked.groupBy("metric").agg(F.sum("value").cast(VALUE_TYPE).alias("value"))


def results(counters: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """The 39 check rows with status, from carried counters and current mart snapshots."""
    fresh = [
        marts[m].selectExpr(f"{sql_string('mart__' + m)} AS metric", f"CAST(count(*) AS {VALUE_TYPE}) AS value")
        for m in S.MARTS
    ]
    fresh.append(
        marts["daily_sales"].selectExpr("'mart__total' AS metric", f"CAST(sum(total_sales) AS {VALUE_TYPE}) AS value")
    )
    names = additive_metrics() + [f"mart__{m}" for m in S.MARTS] + ["mart__total"]
    sums = {"sales__total", "mart__total"}
    wide = (
        reduce(DataFrame.unionByName, [counters] + fresh)
        .groupBy()
        .pivot("metric", names)
        .agg(F.first("value"))
        .selectExpr(*[sql_name(n) if n in sums else f"CAST({sql_name(n)} AS BIGINT) AS {sql_name(n)}" for n in names])
    )
    rows = []
    for t in S.TABLES:
        rows += Q.table_rows(t, _prefix(t))
    rows += [Q.reference_row(c, k, p, sql_name(_orphans(c, k, p))) for c, k, p in Q.REFERENCES]
    rows += [Q.not_empty_row(S.MART, m, sql_name(f"mart__{m}")) for m in S.MARTS]
    staging_total = "CASE WHEN sales__priced_pairs > 0 THEN CAST(round(sales__total, 2) AS DECIMAL(38,2)) END"
    rows.append(Q.totals_row(staging_total, "CAST(round(mart__total, 2) AS DECIMAL(38,2))"))
    return Q.with_status(Q.emit(wide, rows))


def batch_deltas(
    new_raw: dict, new_st: dict, old_st: dict, all_st: dict, old_by_key: dict | None = None, all_by_key: dict | None = None
) -> list[DataFrame]:
    """Every counter change brought by one batch; tables absent from it are empty frames.

    ``old_by_key`` and ``all_by_key`` may hold less history: the rows whose own
    lookup key can occur in the batch. Comparisons on that key use them.
    """
    old_by_key, all_by_key = old_by_key or old_st, all_by_key or all_st
    deltas = []
    for t in S.TABLES:
        deltas += table_deltas(t, new_raw[t], new_st[t], old_by_key[t])
    for child, key, parent in Q.REFERENCES:
        old, everything = (old_by_key, all_by_key) if key == "order_id" else (old_st, all_st)
        deltas.append(reference_delta(child, key, parent, new_st, old, everything))
    deltas.append(sales_delta(new_st, old_by_key, all_by_key))
    return deltas
