"""Every derived table of the platform, built lazily from one landing root.

``Layers`` holds the lazy plans of the silver, staging, gold, star, view and
mart tables for the landed rows visible to one run (``batch_date <= upto``).
Nothing is computed until an action runs; a plan that several consumers share
(silver orders feeds gold, staging, the fact and the checks) is defined once
and Spark reuses its exchanges within a query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators import clean, events, gold, marts, staging, star, views
from lakecart.sources.landing import Landing

DEFAULT_AS_OF = dt.date(2026, 1, 1)


class Layers:
    """The derived tables over the landed rows under ``root``.

    ``as_of`` is the run date used for account ages and future-date checks;
    ``run_ts`` fixes the audit time stamps (default: the query's start time).
    ``previous`` may hold the prior run's ``dim_users``, ``dim_products`` and
    ``fact_orders`` so surrogate keys carry forward, and ``given_keys`` every
    key ever given to them, by any run of any day.
    """

    def __init__(self, spark: SparkSession, root: str, upto=None, as_of=DEFAULT_AS_OF,
                 run_ts=None, previous: dict[str, DataFrame] | None = None, given_keys: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.landing = Landing(spark, root, upto)
        self.as_of = dt.date.fromisoformat(str(as_of))
        self.run_ts = run_ts
        self.previous = previous or {}
        self.given_keys = given_keys or {}

    # newest landed version per key (what silver is typed from)
    @cached_property
    def latest_orders(self) -> DataFrame:
        return clean.latest_orders(self.landing.orders())

    @cached_property
    def latest_users(self) -> DataFrame:
        return clean.latest_users(self.landing.users())

    @cached_property
    def latest_products(self) -> DataFrame:
        return clean.latest_products(self.landing.products())

    @cached_property
    def latest_order_lines(self) -> DataFrame:
        return clean.latest_order_lines(self.landing.order_lines())

    # silver
    @cached_property
    def silver_orders(self) -> DataFrame:
        return clean.type_orders(self.latest_orders, self.run_ts)

    @cached_property
    def silver_users(self) -> DataFrame:
        return clean.type_users(self.latest_users, self.as_of, self.run_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return clean.type_products(self.latest_products, self.run_ts)

    @cached_property
    def silver_order_lines(self) -> DataFrame:
        return clean.type_order_lines(self.latest_order_lines)

    # staging models
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.silver_orders)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.silver_users)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.silver_products)

    # gold
    @cached_property
    def gold_daily_revenue(self) -> DataFrame:
        return gold.gold_daily_revenue(self.silver_orders, self.run_ts)

    @cached_property
    def gold_product_metrics(self) -> DataFrame:
        return gold.gold_product_metrics(self.silver_orders, self.silver_order_lines,
                                         self.silver_products, self.run_ts)

    @cached_property
    def gold_user_order_summary(self) -> DataFrame:
        return gold.gold_user_order_summary(self.silver_orders, self.run_ts)

    # star schema
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    @cached_property
    def dim_users(self) -> DataFrame:
        return star.dim_users(self.stg_users, self.previous.get("dim_users"), self.run_ts, self.given_keys.get("dim_users"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.stg_products, self.previous.get("dim_products"), self.run_ts,
                                 self.given_keys.get("dim_products"))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.stg_orders, self.dim_users, self.previous.get("fact_orders"),
                                self.run_ts, self.given_keys.get("fact_orders"))

    # What the views read of the star schema. Until its tables are made, users and products are told apart by their
    # ids: a view has no keys in its result, so none are given for it.
    @property
    def _users(self) -> DataFrame:
        return self.__dict__["dim_users"] if "dim_users" in self.__dict__ else self.stg_users.withColumn("user_key", F.col("user_id"))

    @property
    def _products(self) -> DataFrame:
        return self.__dict__.get("dim_products", self.stg_products)

    @property
    def _facts(self) -> DataFrame:
        return self.__dict__["fact_orders"] if "fact_orders" in self.__dict__ else star.order_facts(self.stg_orders, self._users)

    # analytics views
    @cached_property
    def view_revenue_daily(self) -> DataFrame:
        return views.view_revenue_daily(self._facts, self.dim_date)

    @cached_property
    def view_revenue_weekly(self) -> DataFrame:
        return views.view_revenue_weekly(self._facts, self.dim_date)

    @cached_property
    def view_customer_ltv(self) -> DataFrame:
        return views.view_customer_ltv(self._facts, self.dim_date, self._users)

    @cached_property
    def view_cohort_retention(self) -> DataFrame:
        return views.view_cohort_retention(self._facts, self.dim_date, self._users)

    @cached_property
    def view_top_products(self) -> DataFrame:
        return views.view_top_products(self._facts, self.silver_order_lines, self._products)

    @cached_property
    def view_payment_breakdown(self) -> DataFrame:
        return views.view_payment_breakdown(self._facts)

    # marts
    @cached_property
    def mart_fct_orders(self) -> DataFrame:
        return marts.mart_fct_orders(self.stg_orders, self.stg_users)

    @cached_property
    def mart_revenue_daily(self) -> DataFrame:
        return marts.mart_revenue_daily(self.mart_fct_orders)

    @cached_property
    def mart_customer_ltv(self) -> DataFrame:
        return marts.mart_customer_ltv(self.mart_fct_orders, self.stg_users)

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return marts.mart_product_performance(self.stg_products, self.gold_product_metrics)

    # clickstream
    @cached_property
    def ingested_events(self) -> DataFrame:
        """Decoded valid messages with their arrival time (the bronze events)."""
        return events.valid_events(self.landing.event_messages())

    @cached_property
    def silver_events(self) -> DataFrame:
        return events.silver_events(self.ingested_events)
