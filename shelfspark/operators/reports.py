"""Sales and replenishment reports of the shop's admin pages, plus wider sales analytics.

Every report is a DataFrame job over whole tables. Date windows are turned into
literal half-open ranges on the raw timestamp column so that Parquet row groups
outside the window are skipped, facts are aggregated by key before they meet a
dimension, and top-k lists end in a single ordered limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.dates import add_months, as_date, month_start, ts_literal
from shelfspark.functions.shares import tasks_for
from shelfspark.sources.tables import Shop

DEFAULT_AS_OF = "2024-12-15"
DEFAULT_DAY = "2024-06-15"


def sales_between(shop: Shop, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Sale headers with start <= sale_date < end (no upper bound when end is None).

    When the sales are stored partitioned by month (column sale_month, 'YYYY-MM'),
    the same window is also stated on the month so whole months are skipped.
    """
    sales = shop.sale_headers
    cond = F.col("sale_date") >= ts_literal(start)
    if end is not None:
        cond = cond & (F.col("sale_date") < ts_literal(end))
    if "sale_month" in sales.columns:
        cond = cond & (F.col("sale_month") >= start.strftime("%Y-%m"))
        if end is not None:
            cond = cond & (F.col("sale_month") <= (end - dt.timedelta(days=1)).strftime("%Y-%m"))
    return sales.where(cond)


def _line_value() -> F.Column:
    """quantity x price of a sale line, exact: INT x DECIMAL(10,2) is DECIMAL(21,2)."""
    return F.col("quantity") * F.col("price")


def sales_previous_month(shop: Shop, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Count and total the sales of the whole calendar month before `as_of`.

    Sales without a user count. One row when the month holds a sale, else none.
    """
    day = as_date(as_of)
    end = month_start(day)
    start = add_months(end, -1)
    sales = sales_between(shop, start, end)
    return (sales.agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("total_sales"))
            .where(F.col("total_orders") > 0)
            .select(F.lit(start.strftime("%Y-%m")).alias("month"), "total_orders",
                    F.col("total_sales").cast("decimal(20,2)").alias("total_sales")))


SALES_PREVIOUS_MONTH_SQL = """
SELECT strftime(DATE '2024-11-01', '%Y-%m') AS month, COUNT(*)::BIGINT AS total_orders,
       SUM(total_price)::DECIMAL(20,2) AS total_sales
FROM sale_headers
WHERE sale_date >= TIMESTAMP '2024-11-01' AND sale_date < TIMESTAMP '2024-12-01'
HAVING COUNT(*) > 0
"""


def sales_on_date(shop: Shop, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Count and total the sales of one calendar day; no row when the day has none."""
    start = as_date(day)
    end = start + dt.timedelta(days=1)
    sales = sales_between(shop, start, end)
    return (sales.agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("total_sales"))
            .where(F.col("total_orders") > 0)
            .select(F.lit(start).alias("date"), "total_orders",
                    F.col("total_sales").cast("decimal(20,2)").alias("total_sales")))


SALES_ON_DATE_SQL = """
SELECT DATE '2024-06-15' AS date, COUNT(*)::BIGINT AS total_orders, SUM(total_price)::DECIMAL(20,2) AS total_sales
FROM sale_headers
WHERE sale_date >= TIMESTAMP '2024-06-15' AND sale_date < TIMESTAMP '2024-06-16'
HAVING COUNT(*) > 0
"""


def daily_sales(shop: Shop) -> DataFrame:
    """Count and total the sales of every calendar day that has any."""
    return (shop.sale_headers.groupBy(F.to_date("sale_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_price").cast("decimal(20,2)").alias("total_sales")))


DAILY_SALES_SQL = """
SELECT CAST(sale_date AS DATE) AS date, COUNT(*)::BIGINT AS total_orders, SUM(total_price)::DECIMAL(20,2) AS total_sales
FROM sale_headers GROUP BY 1
"""


def top_customers(shop: Shop, as_of: str | dt.date = DEFAULT_AS_OF, months: int = 3, k: int = 5) -> DataFrame:
    """Rank customers by money spent on sales since `months` calendar months before `as_of`.

    There is no upper bound on the window. Sales without a known user are
    dropped; roles are not checked. Ties go to the lower user_id. A NULL name
    part prints as the text 'null', as the shop's page shows it.
    """
    start = add_months(as_date(as_of), -months)
    per_user = (sales_between(shop, start)
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("total_orders"),
                     F.sum("total_price").cast("decimal(20,2)").alias("total_spent")))
    users = shop.users.select("user_id", "username", "first_name", "last_name", "email")
    full_name = F.concat(F.coalesce("first_name", F.lit("null")), F.lit(" "), F.coalesce("last_name", F.lit("null")))
    return (per_user.join(users, "user_id")
            .select("user_id", "username", full_name.alias("full_name"), "email", "total_orders", "total_spent")
            .orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
            .limit(k))


TOP_CUSTOMERS_SQL = """
SELECT u.user_id, u.username,
       coalesce(u.first_name, 'null') || ' ' || coalesce(u.last_name, 'null') AS full_name,
       u.email, s.total_orders, s.total_spent
FROM (SELECT user_id, COUNT(*)::BIGINT AS total_orders, SUM(total_price)::DECIMAL(20,2) AS total_spent
      FROM sale_headers WHERE sale_date >= TIMESTAMP '2024-09-15' AND user_id IS NOT NULL GROUP BY user_id) s
JOIN users u USING (user_id)
ORDER BY total_spent DESC, user_id ASC LIMIT 5
"""


def book_sales_since(shop: Shop, start: dt.date) -> DataFrame:
    """Copies and revenue per isbn over the distinct sale lines of sales at or after `start`."""
    recent = sales_between(shop, start).select("sale_id")
    lines = shop.sale_items.join(recent, "sale_id", "left_semi").dropDuplicates(["sale_id", "isbn"])
    return (lines.groupBy("isbn")
            .agg(F.sum("quantity").cast("bigint").alias("total_sold"),
                 F.sum(_line_value()).cast("decimal(31,2)").alias("total_revenue")))


def top_books(shop: Shop, as_of: str | dt.date = DEFAULT_AS_OF, months: int = 3, k: int = 10) -> DataFrame:
    """Rank books by copies sold since `months` calendar months before `as_of`.

    Revenue uses the price paid; title, category and selling_price are the
    book's current values. Ties go to the lower isbn.
    """
    start = add_months(as_date(as_of), -months)
    per_book = book_sales_since(shop, start)
    books = shop.books.select("isbn", "title", "category", "selling_price")
    return (per_book.join(books, "isbn")
            .select("isbn", "title", "category", "selling_price", "total_sold", "total_revenue")
            .orderBy(F.col("total_sold").desc(), F.col("isbn").asc())
            .limit(k))


TOP_BOOKS_SQL = """
WITH lines AS (SELECT DISTINCT i.* FROM sale_items i JOIN sale_headers h USING (sale_id)
               WHERE h.sale_date >= TIMESTAMP '2024-09-15')
SELECT b.isbn, b.title, b.category, b.selling_price,
       SUM(l.quantity)::BIGINT AS total_sold, SUM(l.quantity * l.price)::DECIMAL(31,2) AS total_revenue
FROM lines l JOIN books b USING (isbn)
GROUP BY b.isbn, b.title, b.category, b.selling_price
ORDER BY total_sold DESC, isbn ASC LIMIT 10
"""


def replenishment_summary(shop: Shop, isbn: str | None = None) -> DataFrame:
    """Per book: its restock orders to the publisher, with quantities and statuses.

    A book without orders gets 0, 0 and NULL confirmed/pending counts.
    """
    orders = shop.publisher_orders.where(F.col("isbn").isNotNull())
    books = shop.books.select("isbn", "title")
    if isbn is not None:
        orders = orders.where(F.col("isbn") == isbn)
        books = books.where(F.col("isbn") == isbn)
    per_book = orders.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity_ordered").cast("bigint").alias("total_quantity_ordered"),
        F.sum(F.when(F.col("status") == "Confirmed", 1).otherwise(0)).cast("bigint").alias("confirmed_orders"),
        F.sum(F.when(F.col("status") == "Pending", 1).otherwise(0)).cast("bigint").alias("pending_orders"))
    return (books.join(per_book, "isbn", "left")
            .select("isbn", "title",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("total_quantity_ordered", F.lit(0)).cast("bigint").alias("total_quantity_ordered"),
                    "confirmed_orders", "pending_orders"))


REPLENISHMENT_SUMMARY_SQL = """
SELECT b.isbn, b.title, coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.qty, 0)::BIGINT AS total_quantity_ordered, o.confirmed::BIGINT AS confirmed_orders,
       o.pending::BIGINT AS pending_orders
FROM books b LEFT JOIN (
  SELECT isbn, COUNT(*) AS total_orders, SUM(quantity_ordered) AS qty,
         SUM(CASE WHEN status = 'Confirmed' THEN 1 ELSE 0 END) AS confirmed,
         SUM(CASE WHEN status = 'Pending' THEN 1 ELSE 0 END) AS pending
  FROM publisher_orders WHERE isbn IS NOT NULL GROUP BY isbn) o USING (isbn)
"""


def pending_orders(shop: Shop) -> DataFrame:
    """Restock orders still pending, newest first, with the book's title."""
    orders = shop.publisher_orders.where(F.col("status") == "Pending")
    return (orders.join(shop.books.select("isbn", "title"), "isbn")
            .select("order_id", "isbn", "title", "quantity_ordered", "order_date")
            .orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc()))


PENDING_ORDERS_SQL = """
SELECT o.order_id, o.isbn, b.title, o.quantity_ordered, o.order_date
FROM publisher_orders o JOIN books b USING (isbn)
WHERE o.status = 'Pending'
ORDER BY o.order_date DESC NULLS LAST, o.order_id ASC
"""


def order_history(shop: Shop, user_id: int | None = None) -> DataFrame:
    """Every customer's past sale lines with the header repeated on each line, newest first.

    Lines are dealt out among as many tasks as their number asks for. Headers and books are looked up in hash tables, so
    that a best-seller's lines need not be sorted in one task.
    """
    headers = shop.sale_headers.where(F.col("user_id").isNotNull())
    if user_id is not None:
        headers = headers.where(F.col("user_id") == user_id)
    headers = headers.select("sale_id", "user_id", "sale_date", "total_price")
    books = shop.books.select("isbn", F.col("title").alias("book_name"))
    tasks = tasks_for(shop.sale_items)
    newest_first = [F.col("order_date").desc(), F.col("order_no").asc(), F.col("isbn").asc()]
    return (shop.sale_items.repartition(tasks, "sale_id")
            .join(headers.repartition(tasks, "sale_id").hint("shuffle_hash"), "sale_id").dropDuplicates(["sale_id", "isbn"])
            .repartition(tasks, "isbn").join(books.repartition(tasks, "isbn").hint("shuffle_hash"), "isbn")
            .select("user_id", F.col("sale_id").alias("order_no"), F.col("sale_date").alias("order_date"),
                    "total_price", "isbn", "book_name", "quantity", "price")
            .repartitionByRange(tasks, *newest_first).sortWithinPartitions(*newest_first))


ORDER_HISTORY_SQL = """
SELECT h.user_id, h.sale_id AS order_no, h.sale_date AS order_date, h.total_price, l.isbn,
       b.title AS book_name, l.quantity, l.price
FROM (SELECT DISTINCT * FROM sale_items) l
JOIN sale_headers h USING (sale_id) JOIN books b USING (isbn)
WHERE h.user_id IS NOT NULL
ORDER BY order_date DESC, order_no ASC, isbn ASC
"""


def dashboard(shop: Shop, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: last month's sales total, the top customer and the best-selling book.

    Each figure falls back on its own (0.00 or 'N/A') when its report is empty.
    The three one-row reports are stacked and folded by one global aggregate.
    """
    month = sales_previous_month(shop, as_of).select(
        F.col("total_sales").alias("last_month_sales"), F.lit(None).cast("string").alias("top_customer"),
        F.lit(None).cast("string").alias("best_seller"))
    customer = top_customers(shop, as_of, k=1).select(
        F.lit(None).cast("decimal(20,2)").alias("last_month_sales"), F.col("username").alias("top_customer"),
        F.lit(None).cast("string").alias("best_seller"))
    book = top_books(shop, as_of, k=1).select(
        F.lit(None).cast("decimal(20,2)").alias("last_month_sales"), F.lit(None).cast("string").alias("top_customer"),
        F.col("title").alias("best_seller"))
    stacked = month.unionByName(customer).unionByName(book)
    return stacked.agg(
        F.coalesce(F.max("last_month_sales"), F.lit(0).cast("decimal(20,2)")).alias("last_month_sales"),
        F.coalesce(F.max("top_customer"), F.lit("N/A")).alias("top_customer"),
        F.coalesce(F.max("best_seller"), F.lit("N/A")).alias("best_seller"))


def _known_lines(shop: Shop) -> DataFrame:
    """Distinct sale lines whose sale exists, with the sale's date and user."""
    headers = shop.sale_headers.select("sale_id", "sale_date", "user_id")
    return shop.sale_lines().join(headers, "sale_id")


def monthly_category_sales(shop: Shop) -> DataFrame:
    """Copies, revenue and number of sales per calendar month and stored book category."""
    lines = _known_lines(shop).join(shop.books.select("isbn", "category"), "isbn")
    per_sale = (lines.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"), "category", "sale_id")
                .agg(F.sum("quantity").alias("q"), F.sum(_line_value()).alias("v")))
    return (per_sale.groupBy("month", "category")
            .agg(F.sum("q").cast("bigint").alias("copies"), F.sum("v").cast("decimal(31,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("sales")))


MONTHLY_CATEGORY_SALES_SQL = """
SELECT strftime(h.sale_date, '%Y-%m') AS month, b.category, SUM(l.quantity)::BIGINT AS copies,
       SUM(l.quantity * l.price)::DECIMAL(31,2) AS revenue, COUNT(DISTINCT l.sale_id)::BIGINT AS sales
FROM (SELECT DISTINCT * FROM sale_items) l JOIN sale_headers h USING (sale_id) JOIN books b USING (isbn)
GROUP BY 1, 2
"""


def _sales_per_isbn(shop: Shop) -> DataFrame:
    """Copies and revenue per isbn over distinct sale lines (unknown sales included)."""
    return (shop.sale_lines().groupBy("isbn")
            .agg(F.sum("quantity").cast("bigint").alias("copies"),
                 F.sum(_line_value()).cast("decimal(31,2)").alias("revenue")))


def publisher_sales(shop: Shop) -> DataFrame:
    """Titles sold, copies and revenue per publisher; the name is NULL for an unknown publisher.

    Lines are summed per isbn before they meet the catalog, so a best-seller
    holding a large share of all lines collapses to one row before the join.
    """
    per_book = _sales_per_isbn(shop).join(shop.books.select("isbn", "publisher_id"), "isbn")
    per_publisher = per_book.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("copies").cast("bigint").alias("copies"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
    return (per_publisher.join(shop.publishers.select("publisher_id", "name"), "publisher_id", "left")
            .select("publisher_id", "name", "titles", "copies", "revenue"))


PUBLISHER_SALES_SQL = """
SELECT b.publisher_id, p.name, COUNT(DISTINCT l.isbn)::BIGINT AS titles, SUM(l.quantity)::BIGINT AS copies,
       SUM(l.quantity * l.price)::DECIMAL(31,2) AS revenue
FROM (SELECT DISTINCT * FROM sale_items) l JOIN books b USING (isbn)
LEFT JOIN publishers p ON p.publisher_id = b.publisher_id
GROUP BY b.publisher_id, p.name
"""


def author_sales_ranking(shop: Shop) -> DataFrame:
    """Copies and revenue per author, every co-author credited with the whole line, with a rank.

    The rank orders authors by copies (descending, ties by author_id) and is
    numbered without a single-partition window.
    """
    from shelfspark.functions.ordering import number_rows

    links = shop.book_authors.dropDuplicates(["isbn", "author_id"])
    authors = shop.authors.select("author_id", "author_name")
    per_author = (_sales_per_isbn(shop).join(links, "isbn").groupBy("author_id")
                  .agg(F.count(F.lit(1)).alias("titles"), F.sum("copies").cast("bigint").alias("copies"),
                       F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
                  .join(authors, "author_id"))
    ranked = number_rows(per_author, [F.col("copies").desc(), F.col("author_id").asc()], "rank")
    return ranked.select("author_id", "author_name", "titles", "copies", "revenue",
                         F.col("rank").cast("int").alias("rank"))


AUTHOR_SALES_RANKING_SQL = """
WITH per AS (
  SELECT ba.author_id, a.author_name, COUNT(DISTINCT l.isbn)::BIGINT AS titles, SUM(l.quantity)::BIGINT AS copies,
         SUM(l.quantity * l.price)::DECIMAL(31,2) AS revenue
  FROM (SELECT DISTINCT * FROM sale_items) l JOIN (SELECT DISTINCT * FROM book_authors) ba USING (isbn)
  JOIN authors a ON a.author_id = ba.author_id
  GROUP BY ba.author_id, a.author_name)
SELECT *, (ROW_NUMBER() OVER (ORDER BY copies DESC, author_id ASC))::INT AS rank FROM per
"""


def customer_order_summary(shop: Shop) -> DataFrame:
    """Per customer with a sale: sales, money spent, first and last sale, distinct books bought."""
    headers = shop.sale_headers.where(F.col("user_id").isNotNull())
    per_user = headers.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("spent"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))
    books_per_user = (shop.sale_items.select("sale_id", "isbn")
                      .join(headers.select("sale_id", "user_id"), "sale_id")
                      .select("user_id", "isbn").distinct()
                      .groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_books")))
    return (per_user.join(shop.users.select("user_id", "username"), "user_id")
            .join(books_per_user, "user_id", "left")
            .select("user_id", "username", "orders", "spent", "first_sale", "last_sale",
                    F.coalesce("distinct_books", F.lit(0)).cast("bigint").alias("distinct_books")))


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT u.user_id, u.username, s.orders, s.spent, s.first_sale, s.last_sale,
       coalesce(d.n, 0)::BIGINT AS distinct_books
FROM users u
JOIN (SELECT user_id, COUNT(*)::BIGINT AS orders, SUM(total_price)::DECIMAL(20,2) AS spent,
             MIN(sale_date) AS first_sale, MAX(sale_date) AS last_sale
      FROM sale_headers WHERE user_id IS NOT NULL GROUP BY user_id) s USING (user_id)
LEFT JOIN (SELECT h.user_id, COUNT(DISTINCT i.isbn) AS n FROM sale_items i JOIN sale_headers h USING (sale_id)
           WHERE h.user_id IS NOT NULL GROUP BY h.user_id) d USING (user_id)
"""


def category_mix_per_customer(shop: Shop) -> DataFrame:
    """Share of each customer's copies bought in each stored category."""
    lines = (_known_lines(shop).where(F.col("user_id").isNotNull())
             .join(shop.books.select("isbn", "category"), "isbn"))
    per = lines.groupBy("user_id", "category").agg(F.sum("quantity").cast("bigint").alias("copies"))
    total = F.sum("copies").over(Window.partitionBy("user_id"))
    return (per.withColumn("share", F.col("copies") / total)
            .where(F.col("copies") > 0)
            .select("user_id", "category", "copies", F.col("share").cast("double").alias("share")))


CATEGORY_MIX_PER_CUSTOMER_SQL = """
WITH per AS (
  SELECT h.user_id, b.category, SUM(l.quantity)::BIGINT AS copies
  FROM (SELECT DISTINCT * FROM sale_items) l JOIN sale_headers h USING (sale_id) JOIN books b USING (isbn)
  WHERE h.user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, category, copies, (copies / SUM(copies) OVER (PARTITION BY user_id))::DOUBLE AS share
FROM per QUALIFY copies > 0
"""


def reconcile_sale_totals(shop: Shop) -> DataFrame:
    """Sales whose stored total differs from the sum of their distinct lines, or that have no lines."""
    per_sale = (shop.sale_lines().groupBy("sale_id")
                .agg(F.sum(_line_value()).cast("decimal(31,2)").alias("lines_total")))
    joined = shop.sale_headers.select("sale_id", "total_price").join(per_sale, "sale_id", "left")
    return (joined.where(F.col("lines_total").isNull() | (F.col("lines_total") != F.col("total_price")))
            .select("sale_id", "total_price", "lines_total",
                    (F.col("total_price") - F.col("lines_total")).cast("decimal(32,2)").alias("difference")))


RECONCILE_SALE_TOTALS_SQL = """
SELECT h.sale_id, h.total_price, l.lines_total, (h.total_price - l.lines_total)::DECIMAL(32,2) AS difference
FROM sale_headers h LEFT JOIN (
  SELECT sale_id, SUM(quantity * price)::DECIMAL(31,2) AS lines_total FROM (SELECT DISTINCT * FROM sale_items)
  GROUP BY sale_id) l USING (sale_id)
WHERE l.lines_total IS NULL OR l.lines_total <> h.total_price
"""


def duplicate_emails(shop: Shop) -> DataFrame:
    """Email addresses (compared lower-cased) held by two or more accounts, with their ids."""
    users = shop.users.where(F.col("email").isNotNull()).select("user_id", F.lower("email").alias("email_key"))
    # Most addresses are held once: count first, and list ids only for the others.
    repeated = users.groupBy("email_key").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2)
    return (users.join(repeated, "email_key").groupBy("email_key", "accounts")
            .agg(F.sort_array(F.collect_list("user_id")).alias("user_ids")))


DUPLICATE_EMAILS_SQL = """
SELECT lower(email) AS email_key, COUNT(*)::BIGINT AS accounts, list_sort(list(user_id)) AS user_ids
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def customer_retention(shop: Shop) -> DataFrame:
    """Per month of first purchase and months since: customers of the cohort, those who bought, and their spending."""
    month = F.trunc(F.to_date("sale_date"), "month")
    monthly = (shop.sale_headers.where(F.col("user_id").isNotNull()).groupBy("user_id", month.alias("month"))
               .agg(F.sum("total_price").alias("revenue")))
    cohorts = monthly.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    active = (monthly.join(cohorts, "user_id").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active", "revenue")


CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT user_id, date_trunc('month', sale_date)::DATE AS month, total_price FROM sale_headers
           WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM s GROUP BY user_id)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       (SELECT COUNT(*) FROM c d WHERE d.cohort_month = c.cohort_month)::BIGINT AS cohort_size,
       COUNT(DISTINCT user_id)::BIGINT AS active, SUM(total_price)::DECIMAL(20,2) AS revenue
FROM s JOIN c USING (user_id) GROUP BY 1, 2
"""


def admin_reports(shop: Shop, as_of: str | dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The admin report pages for one reference date, by report name."""
    return {
        "sales_previous_month": sales_previous_month(shop, as_of),
        "sales_on_date": sales_on_date(shop, as_of),
        "top_customers": top_customers(shop, as_of),
        "top_books": top_books(shop, as_of),
        "replenishment_summary": replenishment_summary(shop),
        "pending_orders": pending_orders(shop),
        "dashboard": dashboard(shop, as_of),
    }


def publish_admin_reports(shop: Shop, out: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write every admin report for `as_of` to `{out}/{report}/as_of={date}`; one row per report.

    Each report folder for a date is overwritten, so rerunning a date replaces
    its reports and never duplicates them. rows counts what was written.
    """
    day = as_date(as_of).isoformat()
    spark = shop.spark
    counts = []
    for name, df in admin_reports(shop, as_of).items():
        folder = f"{out.rstrip('/')}/{name}/as_of={day}"
        df.write.mode("overwrite").parquet(folder)
        counts.append(spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report_name"), "rows"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
