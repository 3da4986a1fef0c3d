"""The star schema built from one folder of raw feeds.

:class:`Warehouse` wires staging, history, dimensions and facts together
lazily: each layer is a DataFrame built on request and remembered, so a
report that needs the sales fact plans staging and dimensions once.

Dimensions are shared by several facts, so :meth:`Warehouse.dimension` cuts their lineage with
``checkpoint()`` (written to the shared checkpoint folder) the first time a
fact needs them, the way a warehouse builds dimension tables before facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.latest import current_rows
from starmart.plans import dimensions, facts, history
from starmart.plans.staging import STAGERS
from starmart.session import checkpoint_dir, use_utc
from starmart.sources.feeds import read_feed


class Warehouse:
    """Lazy star schema over the raw ``erp_*`` feeds in ``data_dir``.

    ``raw_tables`` replaces the raw rows of some entities (for instance a
    lake that already holds newer rows landed from the API); ``histories``
    supplies kept customer or product histories instead of replaying them.
    ``one_row_per_id`` says that the raw tables hold current rows only.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_at: dt.datetime | None = None,
        cut_lineage: bool = True,
        raw_tables: dict[str, DataFrame] | None = None,
        histories: dict[str, DataFrame] | None = None,
        one_row_per_id: bool = False,
    ):
        self.spark = use_utc(spark)
        self.data_dir = data_dir
        self.raw_tables = raw_tables or {}
        self.histories = histories or {}
        self.run_at = run_at
        self.one_row_per_id = one_row_per_id
        self.cut_lineage = cut_lineage
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # raw and staging -----------------------------------------------------
    def raw(self, entity: str) -> DataFrame:
        if entity in self.raw_tables:
            return self.raw_tables[entity]
        return self._get(f"raw:{entity}", lambda: read_feed(self.spark, self.data_dir, entity))

    def current(self, entity: str) -> DataFrame:
        if self.one_row_per_id:
            return self.raw(entity)
        return self._get(f"current:{entity}", lambda: current_rows(self.raw(entity)))

    def staged(self, entity: str) -> DataFrame:
        return self._get(f"stg:{entity}", lambda: STAGERS[entity](self.current(entity)))

    # history -------------------------------------------------------------
    def customer_history(self) -> DataFrame:
        if "customers" in self.histories:
            return self.histories["customers"]
        return self._get("snap:customers", lambda: history.snap_customers(None, self.raw("customers")))

    def product_history(self) -> DataFrame:
        if "products" in self.histories:
            return self.histories["products"]
        return self._get("snap:products", lambda: history.snap_products(None, self.raw("products")))

    # dimensions ----------------------------------------------------------
    def _dim(self, name: str, build) -> DataFrame:
        def built():
            df = build()
            if self.cut_lineage:
                checkpoint_dir(self.spark)
                df = df.checkpoint(eager=True)
            return df
        return self._get(f"dim:{name}", built)

    def dim_customer(self) -> DataFrame:
        return self._dim("customer", lambda: dimensions.dim_customer(self.customer_history()))

    def dim_product(self) -> DataFrame:
        return self._dim("product", lambda: dimensions.dim_product(self.product_history()))

    def dim_store(self) -> DataFrame:
        return self._dim("store", lambda: dimensions.dim_store(self.staged("stores")))

    def dim_employee(self) -> DataFrame:
        return self._dim("employee", lambda: dimensions.dim_employee(self.staged("employees")))

    def dim_payment_method(self) -> DataFrame:
        return self._dim(
            "payment_method", lambda: dimensions.dim_payment_method(self.staged("payments"))
        )

    def dim_date(self) -> DataFrame:
        return self._get("dim:date", lambda: dimensions.dim_date(self.spark))

    # facts ---------------------------------------------------------------
    SALES_KEYS = ("customer", "product", "store", "employee")

    def fct_sales(self, keys: tuple[str, ...] = SALES_KEYS) -> DataFrame:
        """The sales fact; ``keys`` limits which dimension keys are filled."""
        dims = {
            "customer": self.dim_customer, "product": self.dim_product,
            "store": self.dim_store, "employee": self.dim_employee,
        }
        return self._get(
            f"fct:sales:{','.join(keys)}",
            lambda: facts.fct_sales(
                self.staged("order_items"),
                self.staged("orders"),
                *[dims[k]() if k in keys else None for k in self.SALES_KEYS],
            ),
        )

    PAYMENT_KEYS = ("customer", "store", "payment_method")

    def fct_payments(self, keys: tuple[str, ...] = PAYMENT_KEYS) -> DataFrame:
        """The payments fact; ``keys`` limits which dimension keys are filled."""
        dims = {
            "customer": self.dim_customer, "store": self.dim_store,
            "payment_method": self.dim_payment_method,
        }
        return self._get(
            f"fct:payments:{','.join(keys)}",
            lambda: facts.fct_payments(
                self.staged("payments"),
                self.staged("orders"),
                *[dims[k]() if k in keys else None for k in self.PAYMENT_KEYS],
            ),
        )

    def flagged_payments(self) -> DataFrame:
        return self._get(
            "fct:flagged", lambda: facts.flagged_payments(self.staged("payments"), self.run_at)
        )

    def fct_inventory_daily(self) -> DataFrame:
        return self._get(
            "fct:inventory",
            lambda: facts.fct_inventory_daily(
                self.staged("inventory_movements"), self.dim_product(), self.dim_store()
            ),
        )

    def fct_order_lifecycle(self) -> DataFrame:
        return self._get(
            "fct:lifecycle",
            lambda: facts.fct_order_lifecycle(
                self.staged("orders"), self.dim_customer(), self.dim_store(), self.dim_employee()
            ),
        )

    DIMENSIONS = ("dim_customer", "dim_product", "dim_store", "dim_employee", "dim_payment_method", "dim_date")
    FACTS = ("fct_sales", "fct_payments", "fct_inventory_daily", "fct_order_lifecycle", "flagged_payments")
