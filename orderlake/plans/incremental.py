"""Incremental maintenance of staging, marts and checks from new raw batches.

``IncrementalStore`` keeps append-only history per table and a snapshot of
each mart per batch::

    {root}/raw/{table}/batch={id}/        raw rows of batch id
    {root}/staging/{table}/batch={id}/    staged rows first seen in batch id,
                                          large tables in part={n}/ by key
    {root}/changed/sales/batch={id}/      item pairs of the orders it touched
    {root}/mart/{name}/batch={id}/        mart snapshot after batch id, with
                                          the sums that the next one adds to
    {root}/quality/batch={id}/            check results after batch id
    {root}/_commits/{id}                  written last: batch id is complete

Readers only see batches up to the last commit, so a batch interrupted
half-way is invisible and, when applied again under the same id, its
folders are overwritten. Applying an id that is already committed does
nothing. Together this makes a batch apply exactly once, which is what
Structured Streaming's ``foreachBatch`` needs to resume after a stop
without losing or repeating rows.

Staged rows are added only if no equal row (NULLs equal) is already
staged, so the staged tables always equal the staging jobs over all rows
seen so far. Marts are never rebuilt: a batch adds to their stored sums what
its orders change (see ``mart_sums``). Orders, items, payments and customers
are stored in parts by a hash of their key, and a batch opens only the parts
that its own keys fall in. New products or translations can move earlier
pairs to other labels; then the orders holding such products are looked up
in all parts and count as touched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.functions.repeats import rows_not_in
from orderlake.operators import sales, staging
from orderlake.operators.sales import build_marts
from orderlake.plans import incremental_checks, mart_sums
from orderlake.sources import files
from orderlake.sources.raw import conform


# Column by whose hash the large tables are stored in parts.
LOOKUP_KEYS: dict[str, str] = {
    "orders": "order_id",
    "order_items": "order_id",
    "payments": "order_id",
    "products": "product_id",
    "customers": "customer_id",
    "sellers": "seller_id",
    "category_translation": "product_category_name",
}

# Staged tables that grow with the orders; their history is stored in parts by key.
PARTED = ("orders", "order_items", "payments", "customers")
PART = "part"
SALES_MARTS = ("daily_sales", "seller_order_summary", "category_sales_summary")


def relabelled_orders(new_st: dict[str, DataFrame], old_st: dict[str, DataFrame], st: dict[str, DataFrame]) -> DataFrame:
    """Ids of earlier orders whose items may change their label through new products or translations."""
    native = new_st["category_translation"].select("product_category_name").distinct()
    products = (
        new_st["products"].select("product_id")
        .unionByName(st["products"].join(native, "product_category_name", "left_semi").select("product_id"))
        .distinct()
    )
    return old_st["order_items"].join(products, "product_id", "left_semi").select("order_id")


class IncrementalStore:
    """Append-only staged history with one commit per applied batch.

    ``parts`` is the number of parts that a new store spreads its large
    tables over; an existing store keeps the number it was made with. More
    parts let small batches open less of a long history, at the price of more
    files per batch.
    """

    def __init__(self, spark: SparkSession, root: str, parallel_writes: int = 4, parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parallel_writes = parallel_writes
        self._new_parts = parts
        self._parts: int | None = None
        self._schemas: dict[tuple[str, str], T.StructType] = {}

    # Layout
    def _path(self, layer: str, name: str, batch_id: int | None = None) -> str:
        base = files.join(self.root, layer, name)
        return base if batch_id is None else files.join(base, f"batch={batch_id}")

    @property
    def parts(self) -> int:
        """Parts per large table, written down when the store takes its first batch."""
        if self._parts is None:
            path = files.join(self.root, "_parts")
            text = files.read_text(self.spark, path)
            if not text:
                text = str(self._new_parts)
                files.create_text(self.spark, path, text)
            self._parts = int(text)
        return self._parts

    def _part(self, table: str, parts: int):
        return F.pmod(F.xxhash64(LOOKUP_KEYS[table]), F.lit(parts)).cast("int").alias(PART)

    def _parts_written(self, batch_id: int, tables: Iterable[str]) -> list[int]:
        """Parts in which a batch has staged rows of the given tables."""
        names = [n for t in tables for n in files.list_names(self.spark, self._path("staging", t, batch_id))]
        return sorted({int(n.removeprefix(f"{PART}=")) for n in names if n.startswith(f"{PART}=")})

    def committed(self) -> int | None:
        ids = [int(n) for n in files.list_names(self.spark, files.join(self.root, "_commits")) if n.isdigit()]
        return max(ids) if ids else None

    def _upto(self, upto: int | None) -> int | None:
        return upto if upto is not None else self.committed()

    # Schemas of empty tables, derived once from the jobs themselves
    def _empty_raw(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], S.raw_schema(table))

    def _schema(self, layer: str, name: str) -> T.StructType:
        key = (layer, name)
        if key not in self._schemas:
            if layer == "raw":
                schema = S.raw_schema(name)
            elif layer == "staging":
                schema = staging.typed(self._empty_raw(name), S.STAGING_SPECS[name]).schema
            else:
                empty_st = {t: self._empty(("staging", t)) for t in S.TABLES}
                schema = build_marts(empty_st)[name].schema
            self._schemas[key] = schema
        return self._schemas[key]

    def _empty(self, key: tuple[str, str]) -> DataFrame:
        # The constant filter tells the optimizer that joins with this table need no other side.
        return self.spark.createDataFrame([], self._schema(*key)).where(F.lit(False))

    # Reading
    def _history(self, layer: str, name: str, upto: int | None, parts: list[int] | None = None) -> DataFrame:
        """Rows of all batches up to ``upto``, of the given parts only if the table has parts."""
        path = self._path(layer, name)
        if upto is None or not files.exists(self.spark, path):
            return self._empty((layer, name))
        folders = ["batch", PART] if layer == "staging" and name in PARTED else ["batch"]
        schema = T.StructType(list(self._schema(layer, name).fields) + [T.StructField(f, T.IntegerType()) for f in folders])
        df = self.spark.read.schema(schema).parquet(path).where(F.col("batch") <= upto)
        if parts is not None and PART in folders:
            df = df.where(F.col(PART).isin(parts))
        return df.drop(*folders)

    def _batch(self, table: str, batch_id: int) -> DataFrame:
        """Rows that one batch added to a staged table."""
        schema = self._schema("staging", table)
        return self.spark.read.schema(schema).parquet(self._path("staging", table, batch_id)).select(*schema.names)

    def raw(self, table: str, upto: int | None = None) -> DataFrame:
        """Raw rows of all batches up to ``upto`` (default: last commit)."""
        return self._history("raw", table, self._upto(upto))

    def staged(self, table: str, upto: int | None = None) -> DataFrame:
        """Staged rows of all batches up to ``upto`` (default: last commit)."""
        return self._history("staging", table, self._upto(upto))

    def mart(self, name: str, upto: int | None = None) -> DataFrame:
        """Mart snapshot as of batch ``upto`` (default: last commit)."""
        v = self._upto(upto)
        if v is None:
            return self._empty(("mart", name))
        return self.spark.read.schema(self._schema("mart", name)).parquet(self._path("mart", name, v))

    def quality_results(self, upto: int | None = None) -> DataFrame:
        v = self._upto(upto)
        if v is None:
            raise FileNotFoundError(f"no committed batch under {self.root}")
        return self.spark.read.parquet(self._path("quality", "results", v))

    # Writing
    def apply(
        self,
        batch_id: int,
        raw_batch: dict[str, DataFrame],
        marts: tuple[str, ...] = S.MARTS,
        with_quality: bool = True,
    ) -> bool:
        """Apply one batch of raw rows; returns False when it was already committed.

        Tables are staged as concurrent jobs, then the mart snapshots and the
        check counters are written as concurrent jobs, then the check results;
        the commit marker comes last.
        """
        from orderlake.concurrency import run_all

        last = self.committed()
        if last is not None and batch_id <= last:
            return False
        part_count = self.parts

        def stage_table(t: str):
            def task() -> None:
                conform(raw_batch[t], t).write.mode("overwrite").parquet(self._path("raw", t, batch_id), compression=files.COMPRESSION)
                stored = self.spark.read.schema(S.raw_schema(t)).parquet(self._path("raw", t, batch_id))
                fresh = staging.stage_stored(stored, t)
                path = self._path("staging", t, batch_id)
                if t not in PARTED:
                    if last is not None:
                        fresh = rows_not_in(fresh, self._history("staging", t, last))
                    fresh.write.mode("overwrite").parquet(path, compression=files.COMPRESSION)
                    return
                if last is not None:
                    parts = [r[PART] for r in stored.select(self._part(t, part_count)).distinct().collect()]
                    fresh = rows_not_in(fresh, self._history("staging", t, last, parts))
                parted = fresh.select("*", self._part(t, part_count)).hint("rebalance", F.col(PART))
                parted.write.mode("overwrite").partitionBy(PART).parquet(path, compression=files.COMPRESSION)

            return task

        run_all({t: stage_table(t) for t in S.TABLES if t in raw_batch}, self.parallel_writes)
        new_st = {
            t: self._batch(t, batch_id)
            if t in raw_batch
            else self._empty(("staging", t))
            for t in S.TABLES
        }
        st = {t: self._history("staging", t, batch_id) for t in S.TABLES}
        tasks = {"marts": lambda: self._update_marts(batch_id, last, new_st, st, marts)}
        if with_quality:
            tasks["counters"] = lambda: self._update_counters(batch_id, last, raw_batch, new_st, st)
        run_all(tasks, self.parallel_writes)
        if with_quality:
            self._write_results(batch_id, st, marts)
        files.create_text(self.spark, files.join(self.root, "_commits", str(batch_id)), "")
        return True

    def _update_marts(
        self, batch_id: int, last: int | None, new_st: dict[str, DataFrame], st: dict[str, DataFrame], marts: tuple[str, ...]
    ) -> None:
        """Write the next snapshot of each mart: the last one plus what this batch changes."""
        from orderlake.concurrency import run_all

        old_st = {t: self._history("staging", t, last) for t in S.TABLES}
        lookups_changed = (
            last is not None
            and "category_sales_summary" in marts
            and not (new_st["products"].isEmpty() and new_st["category_translation"].isEmpty())
        )

        def pairs_with(facts: str) -> DataFrame:
            parts = self._parts_written(batch_id, ("orders", facts))
            touched = new_st[facts].select("order_id").unionByName(
                sales.delivered_orders(new_st["orders"]).select("order_id")
            )
            if facts == "order_items" and lookups_changed:
                touched, parts = touched.unionByName(relabelled_orders(new_st, old_st, st)), None
            old_orders, old_facts = (self._history("staging", t, last, parts) for t in ("orders", facts))
            return mart_sums.changed_pairs(touched.distinct(), new_st["orders"], old_orders, new_st[facts], old_facts)

        def snapshot(name: str, pairs: DataFrame):
            def task() -> None:
                layout = mart_sums.LAYOUTS[name]
                if name == "daily_sales":
                    dated = pairs.where(F.col("order_purchase_timestamp").isNotNull())
                    rows = mart_sums.signed(dated.withColumn(layout.key, F.to_date("order_purchase_timestamp")))
                elif name == "category_sales_summary":
                    rows = self._labelled(pairs, old_st, st, lookups_changed).withColumnRenamed("category", layout.key)
                else:
                    rows = mart_sums.signed(pairs)
                previous = None if last is None else self.spark.read.parquet(self._path("mart", name, last))
                fresh = mart_sums.merge(previous, mart_sums.changes(rows, layout), layout)
                fresh.write.mode("overwrite").parquet(self._path("mart", name, batch_id), compression=files.COMPRESSION)

            return task

        tasks = {}
        if any(m in SALES_MARTS for m in marts):
            path = self._path("changed", "sales", batch_id)
            pairs = pairs_with("order_items").drop("shipping_limit_date")
            pairs.write.mode("overwrite").parquet(path, compression=files.COMPRESSION)
            sold = self.spark.read.schema(pairs.schema).parquet(path)
            tasks = {m: snapshot(m, sold) for m in marts if m in SALES_MARTS}
        if "payment_type_summary" in marts:
            tasks["payment_type_summary"] = snapshot("payment_type_summary", pairs_with("payments"))
        run_all(tasks, self.parallel_writes)

    @staticmethod
    def _labelled(pairs: DataFrame, old_st: dict[str, DataFrame], st: dict[str, DataFrame], lookups_changed: bool) -> DataFrame:
        """Signed pairs with their labels, earlier ones as the lookups gave them then."""
        now = sales.with_category(pairs, st["products"], st["category_translation"])
        if not lookups_changed:
            return mart_sums.signed(now)
        before = pairs.where(F.col(mart_sums.WAS_THERE))
        before = sales.with_category(before, old_st["products"], old_st["category_translation"])
        return now.withColumn(mart_sums.SIGN, F.lit(1)).unionByName(before.withColumn(mart_sums.SIGN, F.lit(-1)))

    def _check_state(self, batch_id: int | None) -> DataFrame | None:
        """Counters after batch ``batch_id``, rebuilt from history if that batch kept none."""
        if batch_id is None:
            return None
        path = self._path("checks", "counters", batch_id)
        if files.exists(self.spark, path):
            return self.spark.read.parquet(path)
        empty = {t: self._empty(("staging", t)) for t in S.TABLES}
        history = {t: self._history("staging", t, batch_id) for t in S.TABLES}
        raw = {t: self._history("raw", t, batch_id) for t in S.TABLES}
        return incremental_checks.fold(None, incremental_checks.batch_deltas(raw, history, empty, history))

    def _update_counters(
        self,
        batch_id: int,
        last: int | None,
        raw_batch: dict[str, DataFrame],
        new_st: dict[str, DataFrame],
        st: dict[str, DataFrame],
    ) -> None:
        """Carry the check counters forward by this batch."""
        new_raw = {
            t: self.spark.read.schema(S.raw_schema(t)).parquet(self._path("raw", t, batch_id))
            if t in raw_batch
            else self._empty(("raw", t))
            for t in S.TABLES
        }
        old_st = {t: self._history("staging", t, last) for t in S.TABLES}
        order_parts = self._parts_written(batch_id, ("orders", "order_items", "payments"))
        parts = {t: order_parts for t in ("orders", "order_items", "payments")}
        parts["customers"] = self._parts_written(batch_id, ("customers",))
        old_by_key, all_by_key = (
            {t: self._history("staging", t, upto, parts.get(t)) for t in S.TABLES} for upto in (last, batch_id)
        )
        deltas = incremental_checks.batch_deltas(new_raw, new_st, old_st, st, old_by_key, all_by_key)
        counters = incremental_checks.fold(self._check_state(last), deltas)
        counters.write.mode("overwrite").parquet(self._path("checks", "counters", batch_id), compression=files.COMPRESSION)

    def _write_results(self, batch_id: int, st: dict[str, DataFrame], marts: tuple[str, ...]) -> None:
        """Write the 39 results from the counters and marts after this batch."""
        counters = self.spark.read.parquet(self._path("checks", "counters", batch_id))
        built = {m: self.mart(m, upto=batch_id) if m in marts else build_marts(st, only=m)[m] for m in S.MARTS}
        results = incremental_checks.results(counters, built)
        results.write.mode("overwrite").parquet(self._path("quality", "results", batch_id), compression=files.COMPRESSION)
