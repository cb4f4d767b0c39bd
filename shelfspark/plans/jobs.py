"""One runnable job per shop query: a function of (spark, root) with default parameters.

`root` is the folder holding the shop's tables as `{name}.parquet`. Jobs that change
tables write them, each under its own name, to the folder `out` (by default a new one
under the shared checkpoint folder) and return their outcomes as written. For tables
that only grow, the new rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import access, accounts, analytics
from shelfspark.operators import carts
from shelfspark.operators import catalog as cat
from shelfspark.operators import checkout as checkout_ops
from shelfspark.operators import customers, duplicates, erasure, ingest, integrity, merge, names, payments, recommend, replay, search_index, stock
from shelfspark.operators import reports
from shelfspark.session import job_output_dir, lasting_output_dir
from shelfspark.sources import redact, requests, tables
from shelfspark.sources.tables import Shop
from shelfspark.sources.writes import append_rows, store


def _shop(spark: SparkSession, root: str) -> Shop:
    return Shop(spark, root)


# Sales reports -------------------------------------------------------------

def top_books(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_books(_shop(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(_shop(spark, root))


def sales_previous_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_previous_month(_shop(spark, root))


def sales_on_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_on_date(_shop(spark, root))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales(_shop(spark, root))


def replenishment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.replenishment_summary(_shop(spark, root))


def pending_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_orders(_shop(spark, root))


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_history(_shop(spark, root))


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard(_shop(spark, root))


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_category_sales(_shop(spark, root))


def publisher_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.publisher_sales(_shop(spark, root))


def author_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.author_sales_ranking(_shop(spark, root))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_summary(_shop(spark, root))


def category_mix_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_mix_per_customer(_shop(spark, root))


def reconcile_sale_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.reconcile_sale_totals(_shop(spark, root))


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_emails(_shop(spark, root))


# Catalog and search ----------------------------------------------------------

def catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog(_shop(spark, root))


def search_global(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_global(_shop(spark, root))


def search_title(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_title(_shop(spark, root))


def search_category(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_category(_shop(spark, root))


def search_author(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_author(_shop(spark, root))


def search_publisher(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_publisher(_shop(spark, root))


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    return cat.stock_status(_shop(spark, root))


def book_by_isbn(spark: SparkSession, root: str) -> DataFrame:
    return cat.book_by_isbn(_shop(spark, root))


def export_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    return cat.export_catalog_json(_shop(spark, root), job_output_dir(spark, "catalog_json"))


# Request log -----------------------------------------------------------------

def parse_api_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_output_dir(spark, "parse_api_requests")
    return requests.write_parsed_requests(_shop(spark, root), f"{out}/requests", f"{out}/quarantine")


def audit_access(spark: SparkSession, root: str) -> DataFrame:
    return access.audit_access(_shop(spark, root))


def route_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    return access.route_traffic_daily(_shop(spark, root))


def request_log_quality(spark: SparkSession, root: str) -> DataFrame:
    return access.request_log_quality(_shop(spark, root))


def movement_log_quality(spark: SparkSession, root: str) -> DataFrame:
    return access.movement_log_quality(_shop(spark, root))


# Carts, payments and customers -----------------------------------------------

def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_lines(_shop(spark, root))


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_totals(_shop(spark, root))


def open_cart_value(spark: SparkSession, root: str) -> DataFrame:
    return carts.open_cart_value(_shop(spark, root))


def cart_add(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "cart_add")
    outcomes = store(carts.cart_add(shop), out, "outcomes")
    store(carts.carts_after_adds(shop, outcomes), out, "shopping_cart")
    return outcomes


def cart_remove(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "cart_remove")
    outcomes = store(carts.cart_remove(shop), out, "outcomes")
    store(carts.cart_after_removals(shop, outcomes), out, "shopping_cart")
    return outcomes


def cart_clear(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return store(carts.cart_clear(_shop(spark, root)), out or job_output_dir(spark, "cart_clear"), "shopping_cart")


def carts_from_events(spark: SparkSession, root: str) -> DataFrame:
    return carts.carts_from_events(_shop(spark, root))


def screen_payments(spark: SparkSession, root: str) -> DataFrame:
    return payments.screen_payments(_shop(spark, root))


def screen_registrations(spark: SparkSession, root: str) -> DataFrame:
    return customers.screen_registrations(_shop(spark, root))


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    return customers.lookup_users(_shop(spark, root))


def apply_logouts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "apply_logouts")
    revoked, cart = customers.apply_logouts(shop)
    store(cart, out, "shopping_cart")
    return store(revoked, out, "revoked_tokens")


# Integrity ---------------------------------------------------------------------

def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_columns(_shop(spark, root))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_keys(_shop(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_references(_shop(spark, root))


def delete_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "delete_users")
    outcomes, users, profiles = integrity.delete_users(shop)
    store(users, out, "users")
    store(profiles, out, "customer_profiles")
    return store(outcomes, out, "outcomes")


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return integrity.integrity_audit(_shop(spark, root), job_output_dir(spark, "integrity_audit"))


def load_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_shop_tables(spark, root, job_output_dir(spark, "typed_tables"))


# Stock and replenishment -------------------------------------------------------

def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_ledger(_shop(spark, root))


def stock_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_closing_balances(_shop(spark, root))


def reorders_from_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "reorders_from_ledger")
    orders = store(stock.reorders_from_ledger(shop), out, "outcomes")
    append_rows(orders, out, "publisher_orders")
    return orders


def reorder_worklist(spark: SparkSession, root: str) -> DataFrame:
    return stock.reorder_worklist(_shop(spark, root))


def restock_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return stock.restock_lead_times(_shop(spark, root))


def adjust_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "adjust_stock")
    outcomes = store(stock.adjust_stock_outcomes(stock.stock_corrections(shop), shop.books), out, "outcomes")
    books, orders = stock.adjust_stock_tables(shop, outcomes)
    store(books, out, "books")
    append_rows(orders, out, "publisher_orders")
    return outcomes.select(*stock.ADJUST_COLUMNS)


def confirm_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "confirm_orders")
    outcomes = store(stock.confirm_orders(shop), out, "outcomes")
    orders, books = stock.confirm_orders_tables(shop, outcomes)
    store(orders, out, "publisher_orders")
    store(books, out, "books")
    return outcomes


# Analytics ---------------------------------------------------------------------

def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_buyers(_shop(spark, root))


def approx_top_books(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_books(_shop(spark, root))


def approx_sale_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_sale_value_quantiles(_shop(spark, root))


def books_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analytics.books_bought_together(_shop(spark, root))


def forecast_book_demand(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forecast_book_demand(_shop(spark, root))


# Logged searches -----------------------------------------------------------------

def answer_logged_searches(spark: SparkSession, root: str) -> DataFrame:
    return search_index.answer_logged_searches(_shop(spark, root))


def zero_result_searches(spark: SparkSession, root: str) -> DataFrame:
    return search_index.zero_result_searches(_shop(spark, root))


def search_by_route(spark: SparkSession, root: str) -> DataFrame:
    return search_index.search_by_route(_shop(spark, root))


# Catalog ingestion ---------------------------------------------------------------

def normalize_books(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_books(_shop(spark, root)).select(*ingest.NORMALIZED_COLUMNS)


def resolve_publishers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "resolve_publishers")
    resolved, created = ingest.resolve_publishers(shop)
    append_rows(created, out, "publishers")
    return store(resolved, out, "outcomes")


def resolve_authors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "resolve_authors")
    resolved, created = ingest.resolve_authors(shop)
    append_rows(created, out, "authors")
    return store(resolved, out, "outcomes")


def ingest_books(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "ingest_books")
    made = ingest.ingest_books(shop)
    for name in ("books", "publishers", "authors", "book_authors"):
        append_rows(made[name], out, name)
    store(made["quarantine"], out, "quarantine")
    return store(made["outcomes"], out, "outcomes")


def register_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "register_customers")
    made = customers.register_customers(shop)
    for name in ("users", "customer_profiles"):
        append_rows(made[name], out, name)
    return store(made["outcomes"], out, "outcomes")


def update_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "update_profiles")
    made = customers.update_profiles(shop)
    for name in ("users", "customer_profiles"):
        store(made[name], out, name)
    return store(made["outcomes"], out, "outcomes")


def checkout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "checkout")
    made = checkout_ops.checkout(shop)
    for name in ("sale_headers", "sale_items", "publisher_orders"):
        append_rows(made[name], out, name)
    for name in ("books", "shopping_cart"):
        store(made[name], out, name)
    return store(made["outcomes"], out, "outcomes")


def publish_admin_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The folder is a lasting one, so publishing a date again replaces its reports."""
    return reports.publish_admin_reports(_shop(spark, root), out or lasting_output_dir(spark, "admin_reports", root))


def cart_views(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_views(_shop(spark, root))


def merge_admin_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "merge_admin_changes")
    made = merge.merge_admin_changes(shop)
    for name in ("publishers", "authors", "book_authors"):
        append_rows(made[name], out, name)
    for name in ("publisher_orders", "corrections", "confirmations", "ingest"):
        store(made[name], out, name)
    return store(made["books"], out, "books")


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forecast_error(_shop(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_retention(_shop(spark, root))


def recommend_books(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_books(_shop(spark, root))


def merge_duplicate_names(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, out = _shop(spark, root), out or job_output_dir(spark, "merge_duplicate_names")
    made = names.merge_duplicate_names(shop)
    for name in ("publishers", "authors", "books", "book_authors"):
        store(made[name], out, name)
    return store(made["outcomes"], out, "outcomes")


def redact_request_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    redacted = redact.redact_request_log(_shop(spark, root).table("api_requests"))
    return store(redacted, out or job_output_dir(spark, "redact_request_log"), "api_requests")


def _replayed(spark: SparkSession, root: str, out: str) -> tuple[Shop, dict[str, DataFrame]]:
    """Serve the whole request log and write all tables; the outcomes are written last, so they tell that a run is complete."""
    shop = _shop(spark, root)
    made = replay.replay(shop)
    for name in ("sale_headers", "sale_items", "publishers", "authors", "book_authors"):
        append_rows(made[name], out, name)
    for name in ("books", "publisher_orders", "shopping_cart", "users", "customer_profiles", "revoked_tokens", "fates", "outcomes"):
        made[name] = store(made[name], out, name)
    return shop, made


def replay_request_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _replayed(spark, root, out or job_output_dir(spark, "replay_request_log"))[1]["outcomes"]


def cart_copy_fates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, made = _replayed(spark, root, out or job_output_dir(spark, "cart_copy_fates"))
    return replay.cart_copy_fates(shop, made["fates"])


def allocate_sale_totals(spark: SparkSession, root: str) -> DataFrame:
    return accounts.allocate_sale_totals(_shop(spark, root))


def demand_during_restock(spark: SparkSession, root: str) -> DataFrame:
    return accounts.demand_during_restock(_shop(spark, root))


def stock_outages(spark: SparkSession, root: str) -> DataFrame:
    return accounts.stock_outages(_shop(spark, root))


def month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    return accounts.month_end_stock(_shop(spark, root))


def erase_inactive_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    made, out = erasure.erase_inactive_customers(_shop(spark, root)), out or job_output_dir(spark, "erase_inactive_customers")
    for name in ("users", "customer_profiles", "shopping_cart", "sale_headers", "api_requests"):
        store(made[name], out, name)
    return store(made["outcomes"], out, "outcomes")


def merge_duplicate_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    made, out = duplicates.merge_duplicate_accounts(_shop(spark, root)), out or job_output_dir(spark, "merge_duplicate_accounts")
    for name in ("users", "customer_profiles", "sale_headers", "shopping_cart"):
        store(made[name], out, name)
    return store(made["outcomes"], out, "outcomes")
