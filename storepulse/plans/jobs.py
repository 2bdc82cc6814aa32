"""One job per report or operation, each a function of ``(spark, root)``.

``root`` is the folder holding the eight stored tables (``<name>.parquet``).
The jobs only wire table scans into the operators; every job returns a lazy
DataFrame and leaves the action to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import demand as dm
from storepulse.operators import enrich as en
from storepulse.operators import inventory as inv
from storepulse.operators import planning as pl
from storepulse.operators import quality as qa
from storepulse.operators import baskets, conditions, riders, rosters, shelf, sla, transfers
from storepulse.session import work_folder
from storepulse.sources import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- delivery service level -------------------------------------------------

def breach_by_store(spark: SparkSession, root: str) -> DataFrame:
    return sla.breach_by_store(_t(spark, root).delivery_orders)


def breach_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.breach_by_traffic(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def promise_length_needed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.promise_length_needed(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def breach_by_load(spark: SparkSession, root: str) -> DataFrame:
    return sla.breach_by_load(_t(spark, root).delivery_orders)


def breach_by_rider(spark: SparkSession, root: str) -> DataFrame:
    return sla.breach_by_rider(_t(spark, root).delivery_orders)


def daily_breach_trend(spark: SparkSession, root: str) -> DataFrame:
    return sla.daily_breach_trend(_t(spark, root).delivery_orders)


def breach_by_traffic_weather(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.breach_by_traffic_weather(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def breach_by_load_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.breach_by_load_traffic(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def breach_heatmap_zone_hour(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.breach_heatmap_zone_hour(t.delivery_orders, t.dark_stores)


def orders_missing_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.orders_missing_flags(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def conflicting_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.conflicting_flags(t.weather_traffic_flags, t.dark_stores, t.delivery_orders)


def store_hour_load(spark: SparkSession, root: str) -> DataFrame:
    return sla.store_hour_load(_t(spark, root).delivery_orders)


def orders_with_load(spark: SparkSession, root: str) -> DataFrame:
    return sla.orders_with_load(_t(spark, root).delivery_orders)


def late_order_list(spark: SparkSession, root: str) -> DataFrame:
    return sla.late_order_list(_t(spark, root).delivery_orders)


def delivery_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return sla.delivery_time_stats(_t(spark, root).delivery_orders)


def rider_workload(spark: SparkSession, root: str) -> DataFrame:
    return sla.rider_workload(_t(spark, root).delivery_orders)


def rider_cross_store_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.rider_cross_store_orders(t.delivery_orders, t.riders)


def breach_by_promise_length(spark: SparkSession, root: str) -> DataFrame:
    return sla.breach_by_promise_length(_t(spark, root).delivery_orders)


def breach_by_rider_tenure(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.breach_by_rider_tenure(t.delivery_orders, t.riders)


def store_capacity_utilisation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sla.store_capacity_utilisation(t.delivery_orders, t.dark_stores)


# --- stock against demand ---------------------------------------------------

def supply_totals(spark: SparkSession, root: str) -> DataFrame:
    return inv.supply_totals(_t(spark, root).inventory_stock)


def demand_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.demand_totals(t.order_items, t.delivery_orders)


def _mismatch(t: Tables) -> DataFrame:
    return inv.inventory_mismatch(t.inventory_stock, t.order_items, t.delivery_orders, t.products)


def inventory_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return _mismatch(_t(spark, root))


def top_overstocked(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.top_overstocked(t.inventory_stock, t.order_items, t.delivery_orders, t.products)


def top_understocked(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.top_understocked(t.inventory_stock, t.order_items, t.delivery_orders, t.products)


def store_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.store_mismatch(t.inventory_stock, t.order_items, t.delivery_orders)


def store_health(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.store_health(t.delivery_orders, t.inventory_stock, t.order_items)


def store_health_rank(spark: SparkSession, root: str) -> DataFrame:
    return inv.store_health_rank(store_health(spark, root))


def stock_regimes(spark: SparkSession, root: str) -> DataFrame:
    return inv.stock_regimes(_mismatch(_t(spark, root)))


def category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return inv.category_mismatch(_mismatch(_t(spark, root)))


def product_split_stock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.product_split_stock(_mismatch(t), t.products)


def running_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.running_stock_balance(t.inventory_stock, t.order_items, t.delivery_orders)


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    return inv.stockout_days(running_stock_balance(spark, root))


def restock_cadence(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inv.restock_cadence(t.inventory_stock, t.products)


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return transfers.stock_transfer_plan(t.inventory_stock, t.order_items, t.delivery_orders, t.dark_stores)


def batch_expiry(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return shelf.batch_expiry(t.inventory_stock, t.products, t.order_items, t.delivery_orders)


def store_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return shelf.store_accounts(t.inventory_stock, t.products, t.order_items, t.delivery_orders)


# --- riders -----------------------------------------------------------------

def rider_staffing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return riders.rider_staffing(t.delivery_orders, t.riders)


def rider_shift_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rosters.rider_shift_plan(t.delivery_orders, t.riders)


def breach_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return rosters.breach_level_shifts(_t(spark, root).delivery_orders)


def rider_efficiency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return riders.rider_efficiency(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


# --- enrichment and lookups -------------------------------------------------

def orders_with_conditions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.orders_with_conditions(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def order_values(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.order_values(t.delivery_orders, t.order_items)


def order_value_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return en.order_value_reconciliation(order_values(spark, root))


def stores_per_city(spark: SparkSession, root: str) -> DataFrame:
    return en.stores_per_city(_t(spark, root).dark_stores)


def riders_per_store(spark: SparkSession, root: str) -> DataFrame:
    return en.riders_per_store(_t(spark, root).riders)


def distinct_zones(spark: SparkSession, root: str) -> DataFrame:
    return en.distinct_zones(_t(spark, root).dark_stores)


def zone_hour_grid(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.zone_hour_grid(t.dark_stores, t.weather_traffic_flags)


def expected_delivery(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.expected_delivery(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def clean_condition_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return conditions.clean_condition_feed(t.weather_traffic_flags, t.dark_stores)


def late_order_causes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return conditions.late_order_causes(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def customer_city_mix(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.customer_city_mix(t.delivery_orders, t.customers, t.dark_stores)


def price_at_order_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.price_at_order_drift(t.order_items, t.products)


# --- demand shape -----------------------------------------------------------

def customer_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dm.customer_tiers(t.customers, t.delivery_orders)


def demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return dm.demand_profile(_t(spark, root).delivery_orders)


def demand_profile_by_store(spark: SparkSession, root: str) -> DataFrame:
    return dm.demand_profile_by_store(_t(spark, root).delivery_orders)


def weekend_uplift(spark: SparkSession, root: str) -> DataFrame:
    return dm.weekend_uplift(_t(spark, root).delivery_orders)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dm.basket_size_distribution(t.delivery_orders, t.order_items)


def revenue_by_store_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dm.revenue_by_store_category(t.order_items, t.delivery_orders, t.products)


def top_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dm.top_products_per_store(t.order_items, t.delivery_orders)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return baskets.customer_retention(_t(spark, root).delivery_orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, root).order_items)


def discount_cannibalisation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return baskets.discount_cannibalisation(t.order_items, t.products)


# --- constraints and table checks -------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_primary_keys(_t(spark, root).all())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_foreign_keys(_t(spark, root).all())


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_domains(_t(spark, root).all())


def check_widths(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_widths(_t(spark, root).all())


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.constraint_report(_t(spark, root).all())


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.table_counts(_t(spark, root).all())


# --- planning ---------------------------------------------------------------

def assign_dense_ids(spark: SparkSession, root: str) -> DataFrame:
    return pl.assign_dense_ids(_t(spark, root).inventory_stock)


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pl.restock_plan(t.dark_stores, t.products, inv.demand_totals(t.order_items, t.delivery_orders))


def weighted_basket_sample(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pl.weighted_basket_sample(t.delivery_orders, t.products)


# --- table movement ---------------------------------------------------------

def export_tables_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    from storepulse.plans.loading import export_tables_csv as export

    return export(_t(spark, root).all(), out_root or work_folder(spark, "csv-export"))


def quarantine_bad_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    from storepulse.plans.loading import quarantine_bad_rows as split

    return split(_t(spark, root).all(), out_root or work_folder(spark, "quarantine"))


def ops_reports_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    from storepulse.plans.refresh import ops_reports_refresh as refresh

    return refresh(spark, root, out_root or work_folder(spark, "reports"))


# --- estimates, samples and models ------------------------------------------

def approx_delivery_percentiles(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.estimates import approx_delivery_percentiles as job

    return job(_t(spark, root).delivery_orders)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.estimates import approx_distinct_customers as job

    return job(_t(spark, root).delivery_orders)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.estimates import approx_top_products as job

    return job(_t(spark, root).order_items)


def sampled_breach_by_store(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.estimates import sampled_breach_by_store as job

    return job(_t(spark, root).delivery_orders)


def stratified_order_sample(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.estimates import stratified_order_sample as job

    return job(_t(spark, root).delivery_orders)


def estimate_store_effects(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.models import estimate_store_effects as job

    t = _t(spark, root)
    return job(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def fit_delivery_delay_model(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.models import fit_delivery_delay_model as job

    t = _t(spark, root)
    return job(t.delivery_orders, t.dark_stores, t.weather_traffic_flags, t.order_items)


def breach_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.models import breach_risk_model as job

    t = _t(spark, root)
    return job(t.delivery_orders, t.dark_stores, t.weather_traffic_flags, t.order_items)


def quote_delivery_promises(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.models import quote_delivery_promises as job

    t = _t(spark, root)
    return job(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def expected_breach_agreement(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.models import expected_breach_agreement as job

    t = _t(spark, root)
    return job(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.forecast import demand_forecast as job

    t = _t(spark, root)
    return job(t.order_items, t.delivery_orders)


def daily_restock_decisions(spark: SparkSession, root: str) -> DataFrame:
    from storepulse.operators.restocking import daily_restock_decisions as job

    t = _t(spark, root)
    return job(t.order_items, t.delivery_orders, t.products)
