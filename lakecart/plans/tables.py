"""The platform's tables and reports, each computed from a landing root.

Every function takes a session and the folder holding the landed tables
(``shop_orders``, ``shop_users``, ``shop_products``, ``order_lines``,
``event_messages``, ``consumer_commits``) and returns a lazy DataFrame over
all landed rows.  Parameters default to the run date the platform reports
for (``as_of`` 2026-01-01, extract day 2025-06-30).
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.functions.dedup import first_per_key
from lakecart.operators import attribution, baskets, clean, event_fields, events, extract, identities, marts, merge, quality, quarantine, repeat_purchases, reports, restatements, staging, star
from lakecart.plans.layers import DEFAULT_AS_OF, Layers
from lakecart.sources.landing import LANDED_ORDER_LINES, Landing

log = logging.getLogger(__name__)

DEFAULT_DAY = dt.date(2025, 6, 30)


def _layers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> Layers:
    return Layers(spark, root, as_of=as_of)


# ---- silver and staging -------------------------------------------------

def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """One clean, typed row per order (latest landed version)."""
    return _layers(spark, root).silver_orders


def silver_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One clean row per user with normalised contact fields and cohort."""
    return _layers(spark, root, as_of).silver_users


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per sellable product with typed prices and margin."""
    return _layers(spark, root).silver_products


def silver_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per order line with its total recomputed."""
    return _layers(spark, root).silver_order_lines


def cleaning_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and dropped by cleaning, per entity and landing day."""
    land = Landing(spark, root)
    return clean.cleaning_row_audit(land.orders(), land.users(), land.products(), land.order_lines())


def cleaning_row_audit_reference(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cleaning has to keep, per entity and landing day, stated without the cleaning rules."""
    land = Landing(spark, root)
    return clean.cleanable_rows(land.orders(), land.users(), land.products(), land.order_lines())


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's typed order model."""
    return _layers(spark, root).stg_orders


def stg_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The warehouse's typed user model."""
    return _layers(spark, root, as_of).stg_users


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's typed product model."""
    return _layers(spark, root).stg_products


def staging_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders rendered as the all-text warehouse staging table."""
    return staging.staging_text_rows(_layers(spark, root).silver_orders)


# ---- gold ---------------------------------------------------------------

def gold_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed-order revenue per order day and shipping country."""
    return _layers(spark, root).gold_daily_revenue


def gold_product_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per order day and product: units, revenue, orders, buyers, profit."""
    return _layers(spark, root).gold_product_metrics


def gold_user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per buying user: orders, revenue, first and last order, repeat flag."""
    return _layers(spark, root).gold_user_order_summary


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, each landing day that changed its completed revenue."""
    return restatements.revenue_restatements(Landing(spark, root).orders())


def products_bought_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every product the ``k`` products most often in the same completed order."""
    layers = _layers(spark, root)
    return baskets.products_bought_together(layers.silver_orders, layers.silver_order_lines, layers.silver_products, k)


# ---- star schema, views and marts ---------------------------------------

def dim_users_history(spark: SparkSession, root: str) -> DataFrame:
    """User dimension with one row per period of equal attributes."""
    return star.dim_users_history(Landing(spark, root).users())


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 user dimension with surrogate keys."""
    return _layers(spark, root).dim_users


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 product dimension with surrogate keys."""
    return _layers(spark, root).dim_products


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact with order, user and calendar keys."""
    return _layers(spark, root).fact_orders


def view_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).view_revenue_daily


def view_revenue_weekly(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).view_revenue_weekly


def view_customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).view_customer_ltv


def view_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).view_cohort_retention


def view_top_products(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).view_top_products


def view_payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).view_payment_breakdown


def mart_fct_orders(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).mart_fct_orders


def mart_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).mart_revenue_daily


def mart_customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).mart_customer_ltv


def mart_product_performance(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).mart_product_performance


def mart_cohort_value(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spending of each signup cohort by month since signup."""
    layers = _layers(spark, root, as_of)
    return marts.mart_cohort_value(layers.mart_fct_orders, layers.stg_users, layers.as_of)


# ---- reports ------------------------------------------------------------

def report_revenue_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.report_revenue_30d(_layers(spark, root).view_revenue_daily, as_of)


def report_daily_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.report_daily_trend(_layers(spark, root).view_revenue_daily, as_of)


def report_top_countries(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return reports.report_top_countries(_layers(spark, root).view_revenue_daily, as_of, k)


def report_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_customer_segments(_layers(spark, root).view_customer_ltv)


def report_wow_growth(spark: SparkSession, root: str, weeks: int = 8) -> DataFrame:
    return reports.report_wow_growth(_layers(spark, root).view_revenue_weekly, weeks)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Gold, star-view and finance-mart revenue side by side per order day."""
    layers = _layers(spark, root)
    return reports.revenue_reconciliation(layers.gold_daily_revenue, layers.view_revenue_daily,
                                          layers.mart_revenue_daily)


# ---- quality ------------------------------------------------------------

def orders_quality_checks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.orders_quality_checks(_layers(spark, root).silver_orders, as_of)


def users_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.users_quality_checks(_layers(spark, root).silver_users)


def all_quality_checks(layers: Layers) -> DataFrame:
    """The order and user check rows together (what the gate decides on)."""
    return (quality.orders_quality_checks(layers.silver_orders, layers.as_of)
            .unionByName(quality.users_quality_checks(layers.silver_users)))


def quality_gate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.quality_gate(all_quality_checks(_layers(spark, root, as_of)))


def quality_quarantine(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The silver orders and users that make the quality gate fail, with the check that each breaks."""
    layers = _layers(spark, root, as_of)
    return quarantine.quality_quarantine(layers.silver_orders, layers.silver_users, layers.as_of)


def model_test_results(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.model_test_results(layers.stg_orders, layers.stg_users, layers.stg_products)


def reference_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.reference_integrity_checks(layers.silver_orders, layers.silver_users,
                                              layers.silver_order_lines, layers.silver_products)


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose total differs from the sum of their lines, to be corrected before revenue is reported."""
    layers = _layers(spark, root)
    return quality.order_total_mismatches(layers.silver_orders, layers.silver_order_lines)


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The customer behind each user account, found by shared email addresses."""
    return identities.customer_identities(Landing(spark, root).users())


def repeat_purchase_scores(spark: SparkSession, root: str, cutoff=dt.date(2025, 10, 3), days: int = 90) -> DataFrame:
    """How likely each customer is to order again within ``days`` of ``cutoff``, for loyalty and win-back campaigns."""
    landing = Landing(spark, root)
    return repeat_purchases.repeat_purchase_scores(landing.orders(), landing.users(), cutoff, days)


def signup_not_future_check(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.signup_not_future_check(_layers(spark, root, as_of).silver_users, as_of)


# ---- extraction ---------------------------------------------------------

class Source:
    """The operational source as the landed extracts reveal it: the newest
    landed version of every key.

    Each table is opened when it is first used, so a missing one stops only what reads it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._landing = Landing(spark, root)

    @cached_property
    def orders(self) -> DataFrame:
        return extract.source_snapshot(self._landing.orders(), "order_id")

    @cached_property
    def users(self) -> DataFrame:
        return extract.source_snapshot(self._landing.users(), "user_id")

    @cached_property
    def products(self) -> DataFrame:
        return extract.source_snapshot(self._landing.products(), "product_id")

    @cached_property
    def order_lines(self) -> DataFrame:
        return extract.source_order_lines(self._landing.table(LANDED_ORDER_LINES))

    def written(self, path: str) -> Source:
        """The same source with its tables written below ``path``, for extracts of many days."""
        for name in ("orders", "users", "products", "order_lines"):
            try:
                getattr(self, name).write.parquet(f"{path}/{name}")
            except AnalysisException:
                # A table that can't be read fails again, and is reported, in each day's extract of it.
                log.exception("source table %s is not readable", name)
                continue
            self.__dict__[name] = self._landing.spark.read.parquet(f"{path}/{name}")
        return self


def extract_orders_created(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    src = Source(spark, root)
    return extract.extract_orders(src.orders, src.users, day)


def extract_order_lines_by_order_day(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    src = Source(spark, root)
    return extract.extract_order_items(src.order_lines, src.orders, day)


def extract_users_changed(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return extract.extract_users(Source(spark, root).users, day)


def extract_products_changed(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return extract.extract_products(Source(spark, root).products, day)


def extract_full_snapshot(spark: SparkSession, root: str, table: str = "users") -> DataFrame:
    src = Source(spark, root)
    return extract.extract_full(table, src.users, src.products)


# ---- key-based mutations ------------------------------------------------

def upsert_by_key(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Users landed before ``day`` merged with that day's batch by user id."""
    users = Landing(spark, root).users()
    day = F.lit(str(day)).cast("date")
    target = users.where(F.col("batch_date") < day)
    batch = users.where(F.col("batch_date") == day)
    return merge.upsert_by_key(target, batch, ["user_id"])


def insert_ignore(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Orders known before ``day`` plus the new order ids of that day's batch."""
    orders = Landing(spark, root).orders()
    day = F.lit(str(day)).cast("date")
    earlier = orders.where((F.col("batch_date") < day) & F.col("order_id").isNotNull())
    target = first_per_key(earlier, ["order_id"], [F.col("batch_date"), F.col("updated_at")])
    batch = orders.where(F.col("batch_date") == day)
    return merge.insert_ignore(target, batch, ["order_id"])


# ---- clickstream --------------------------------------------------------

def silver_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id: first arrival, parsed time, flat properties."""
    return _layers(spark, root).silver_events


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return events.session_summary(_layers(spark, root).silver_events)


def order_event_attribution(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return events.order_event_attribution(layers.silver_events, layers.silver_orders)


def channel_attribution(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Revenue of completed orders by the traffic sources of the buyers' visits before them."""
    layers = _layers(spark, root)
    return attribution.channel_attribution(layers.silver_orders, events.session_summary(layers.silver_events), days)


def event_schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The fields that clickstream messages carry, to notice changes in what producers send."""
    return event_fields.event_schema_inventory(Landing(spark, root).event_messages())


def product_engagement(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return events.product_engagement(layers.silver_events, layers.silver_products)


def search_terms_daily(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return events.search_terms_daily(_layers(spark, root).silver_events, k)


def cart_abandonment_daily(spark: SparkSession, root: str) -> DataFrame:
    return events.cart_abandonment_daily(_layers(spark, root).silver_events)


def abandoned_carts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Carts left behind over the whole clickstream, computed in batch."""
    return events.abandoned_carts(_layers(spark, root).silver_events)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return events.approx_daily_visitors(_layers(spark, root).silver_events)


def approx_product_viewers(spark: SparkSession, root: str) -> DataFrame:
    return events.approx_product_viewers(_layers(spark, root).silver_events)


def funnel_metrics(spark: SparkSession, root: str) -> DataFrame:
    return events.funnel_metrics(_layers(spark, root).silver_events)


def stream_hourly_metrics_batch(spark: SparkSession, root: str, allowed_lateness: str = "2 hours") -> DataFrame:
    """Final hourly event metrics over the whole clickstream, computed in batch."""
    return events.stream_hourly_metrics(_layers(spark, root).silver_events, allowed_lateness)


def malformed_message_audit(spark: SparkSession, root: str) -> DataFrame:
    return events.malformed_message_audit(Landing(spark, root).event_messages())


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return events.late_event_audit(_layers(spark, root).silver_events)


def stream_backlog(spark: SparkSession, root: str, limit: int = 10_000) -> DataFrame:
    land = Landing(spark, root)
    return events.stream_backlog(land.event_messages(), land.consumer_commits(), limit)


def events_republish_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ingested events as (key, JSON value) messages, computed in batch."""
    return events.republish_messages(events.ingest_rows(Landing(spark, root).event_messages()))
