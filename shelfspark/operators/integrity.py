"""Integrity checks of the shop's stored tables, re-aimed from per-row database constraints.

The database would refuse a bad row when it is written; here whole tables are
checked at once. Column rules become one pass per table that explodes the
broken rules of each row, key rules become grouped counts, and foreign keys
become anti joins from the distinct referencing values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.shares import tasks_for
from shelfspark.schemas import CATEGORIES, FOREIGN_KEYS, ORDER_STATUSES, PRIMARY_KEYS, RELATIONAL_TABLES, ROLES
from shelfspark.sources.tables import Shop

# Columns the schema declares NOT NULL (ids are covered by the key checks).
NOT_NULL = {
    "users": ["username", "role"],
    "customer_profiles": ["phone_number", "shipping_address"],
    "sale_headers": ["total_price"],
    "publishers": ["name"],
    "books": ["title", "publisher_id", "selling_price", "category", "threshold"],
    "shopping_cart": ["quantity"],
    "sale_items": ["quantity", "price"],
    "authors": ["author_name"],
    "publisher_orders": ["quantity_ordered"],
}

# Enumerated columns and their allowed values (compared ignoring case).
ENUMS = {
    ("users", "role"): ROLES,
    ("books", "category"): CATEGORIES,
    ("publisher_orders", "status"): ORDER_STATUSES,
}

# Declared maximum lengths, in characters.
LENGTHS = {
    "users": {"username": 100, "first_name": 100, "last_name": 100, "email": 255},
    "publishers": {"name": 255, "telephone": 20},
    "books": {"title": 255, "isbn": 13},
    "authors": {"author_name": 255},
    "customer_profiles": {"phone_number": 20},
    "shopping_cart": {"isbn": 13},
    "sale_items": {"isbn": 13},
    "book_authors": {"isbn": 13},
    "publisher_orders": {"isbn": 13},
}

# Key columns used as a row's printed key.
ROW_KEYS = {
    "shopping_cart": ["user_id", "isbn"],
    "sale_items": ["sale_id", "isbn"],
    "book_authors": ["isbn", "author_id"],
}


def row_key(table: str, df: DataFrame) -> Column:
    cols = ROW_KEYS.get(table, [df.columns[0]])
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def rule_specs(table: str) -> list[tuple[str, str]]:
    """(column, rule) for every column rule of `table`."""
    specs = [(col, "NOT_NULL") for col in NOT_NULL.get(table, [])]
    specs += [(col, "ENUM") for (t, col) in ENUMS if t == table]
    specs += [(col, "LENGTH") for col in LENGTHS.get(table, {})]
    if table == "books":
        specs.append(("threshold", "CHECK"))
    return specs


def rule_broken(table: str, col: str, rule: str) -> Column:
    """True when a row breaks `rule` on `col` (never NULL)."""
    if rule == "NOT_NULL":
        return F.col(col).isNull()
    if rule == "ENUM":
        allowed = [a.lower() for a in ENUMS[(table, col)]]
        return F.col(col).isNotNull() & ~F.lower(col).isin(*allowed)
    if rule == "LENGTH":
        return F.coalesce(F.length(col) > LENGTHS[table][col], F.lit(False))
    return F.coalesce(F.col("threshold") < 1, F.lit(False))


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for every column rule of `table`."""
    return [(col, rule, rule_broken(table, col, rule)) for col, rule in rule_specs(table)]


def broken_rules(table: str) -> Column:
    """array<struct<column_name, rule>> of the rules a row breaks."""
    found = [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
             for col, rule, cond in column_rules(table)]
    if not found:
        return F.array().cast("array<struct<column_name:string,rule:string>>")
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def check_columns(shop: Shop) -> DataFrame:
    """Every stored value breaking a not-null, enumeration, length or threshold rule."""
    parts = []
    for table in RELATIONAL_TABLES:
        if not rule_specs(table):
            continue
        df = shop.table(table)
        parts.append(df.select(F.lit(table).alias("table_name"), row_key(table, df).alias("row_key"),
                               F.explode(broken_rules(table)).alias("r"))
                     .select("table_name", "row_key", "r.column_name", "r.rule"))
    return reduce(DataFrame.unionByName, parts).distinct()


def key_checks() -> list[tuple[str, str, list[str], bool]]:
    """(table, key_name, columns, lower-case) for every key the shop declares, usernames included."""
    checks = [(t, "|".join(cols), cols, False) for t, cols in PRIMARY_KEYS.items()]
    checks.append(("users", "username", ["username"], True))
    return checks


def check_keys(shop: Shop) -> DataFrame:
    """Key values held by two or more rows, identical copies included; NULL keys ignored.

    The keys of all tables are dealt out together, among as many tasks as their number asks for.
    """
    parts, names = [], []
    for table, key_name, cols, lower in key_checks():
        values = [F.lower(c) if lower else F.col(c).cast("string") for c in cols]
        keyed = shop.table(table).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        parts.append(keyed.select(F.lit(len(names)).alias("_check"), F.concat_ws("|", *values).alias("key_value")))
        names.append(F.struct(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name")))
    keys = reduce(DataFrame.unionByName, parts)
    held = (keys.repartition(tasks_for(keys), "_check", "key_value").groupBy("_check", "key_value")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
            .withColumn("_name", F.array(*names)[F.col("_check")]))
    return held.select("_name.table_name", "_name.key_name", "key_value", "copies")


def check_references(shop: Shop) -> DataFrame:
    """Values of foreign keys that point to no row of the referenced table (NULL never does)."""
    parts = []
    for table, col, parent, parent_col in FOREIGN_KEYS:
        counts = (shop.table(table).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        keys = shop.table(parent).select(F.col(parent_col).alias("_v"))
        parts.append(counts.join(keys, "_v", "left_anti")
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             F.col("_v").cast("string").alias("value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def delete_users(shop: Shop, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, users after, customer_profiles after) for deleting a set of accounts.

    A user that a sale or a cart line still refers to is REFERENCED and kept; an
    unknown id is NOT_FOUND. Deleted users take their profiles with them.
    Without `ids`, the set is every user id divisible by 7.
    """
    if ids is None:
        ids = shop.users.where(F.col("user_id") % 7 == 0).select("user_id")
    wanted = ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = shop.users.select("user_id").distinct().withColumn("_known", F.lit(True))
    referrers = (shop.sale_headers.select("user_id").unionByName(shop.shopping_cart.select("user_id"))
                 .where(F.col("user_id").isNotNull()).distinct().withColumn("_ref", F.lit(True)))
    outcomes = (wanted.join(known, "user_id", "left").join(referrers, "user_id", "left")
                .select("user_id", F.when(F.col("_known").isNull(), F.lit("NOT_FOUND"))
                        .when(F.col("_ref").isNotNull(), F.lit("REFERENCED")).otherwise(F.lit("OK")).alias("status")))
    deleted = outcomes.where(F.col("status") == "OK").select("user_id")
    users = shop.users.join(deleted, "user_id", "left_anti")
    profiles = shop.customer_profiles.join(deleted, "user_id", "left_anti")
    return outcomes, users, profiles


DELETE_USERS_SQL = """
WITH w AS (SELECT DISTINCT user_id FROM users WHERE user_id % 7 = 0)
SELECT w.user_id, CASE WHEN w.user_id NOT IN (SELECT user_id FROM users) THEN 'NOT_FOUND'
                       WHEN w.user_id IN (SELECT user_id FROM sale_headers WHERE user_id IS NOT NULL
                                          UNION SELECT user_id FROM shopping_cart) THEN 'REFERENCED'
                       ELSE 'OK' END AS status
FROM w
"""


def audit_table(shop: Shop, table: str) -> DataFrame:
    """One table's distinct rows, each with every reason it is quarantined (empty when clean)."""
    stored = shop.table(table)
    rows = stored.distinct()
    reasons = [F.transform(broken_rules(table), lambda r: F.concat(F.lit("COLUMN:"), r["column_name"], F.lit(":"),
                                                                   r["rule"]))]
    # Foreign keys: flag a row whose non-NULL value is absent from the referenced table.
    for i, (t, col, parent, parent_col) in enumerate(FOREIGN_KEYS):
        if t != table:
            continue
        flag = f"_orphan{i}"
        keys = shop.table(parent).select(F.col(parent_col).alias(col)).distinct().withColumn(flag, F.lit(False))
        rows = rows.join(keys, col, "left").withColumn(flag, F.col(col).isNotNull() & F.col(flag).isNull())
        reasons.append(F.when(F.col(flag), F.array(F.lit(f"REFERENCE:{col}"))).otherwise(F.array()))
    # Keys still held by another remaining row.
    for j, (t, key_name, cols, lower) in enumerate(key_checks()):
        if t != table:
            continue
        flag = f"_dup{j}"
        key = F.concat_ws("|", *[F.lower(c) if lower else F.col(c).cast("string") for c in cols])
        nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        rows = rows.withColumn(f"_key{j}", F.when(nonnull, key))
        held = (rows.where(F.col(f"_key{j}").isNotNull()).groupBy(f"_key{j}").agg(F.count(F.lit(1)).alias(flag))
                .where(F.col(flag) > 1))
        rows = rows.join(held, f"_key{j}", "left")
        reasons.append(F.when(F.col(flag).isNotNull(), F.array(F.lit(f"KEY:{key_name}"))).otherwise(F.array()))
    reason_col = F.flatten(F.array(*[r.cast("array<string>") for r in reasons]))
    return rows.withColumn("reasons", reason_col).select(*stored.columns, "reasons")


def integrity_audit(shop: Shop, out: str | None = None) -> DataFrame:
    """Counts per table of stored, clean and quarantined rows; optionally writes both sets.

    With `out`, each table's distinct rows are written once to `{out}/{table}`,
    partitioned by `quarantined`: clean rows under quarantined=false and
    quarantined rows, with every reason found, under quarantined=true.
    """
    parts = []
    for table in RELATIONAL_TABLES:
        audited = audit_table(shop, table).withColumn("quarantined", F.size("reasons") > 0)
        if out:
            folder = f"{out.rstrip('/')}/{table}"
            audited.write.mode("overwrite").partitionBy("quarantined").parquet(folder)
            audited = shop.spark.read.parquet(folder).withColumn("quarantined", F.col("quarantined").cast("boolean"))
        counts = audited.agg(F.count(F.when(~F.col("quarantined"), 1)).alias("rows_clean"),
                             F.count(F.when(F.col("quarantined"), 1)).alias("rows_quarantined"))
        read = shop.table(table).agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(read.unionByName(counts, allowMissingColumns=True)
                     .agg(F.max("rows_read").alias("rows_read"), F.max("rows_clean").alias("rows_clean"),
                          F.max("rows_quarantined").alias("rows_quarantined"))
                     .select(F.lit(table).alias("table_name"), "rows_read", "rows_clean", "rows_quarantined"))
    return reduce(DataFrame.unionByName, parts)


def _check_columns_sql() -> str:
    parts = []
    for table in RELATIONAL_TABLES:
        cols = ROW_KEYS.get(table)
        key = ("concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + ")") if cols else None
        for col, rule in rule_specs(table):
            if rule == "NOT_NULL":
                cond = f"{col} IS NULL"
            elif rule == "ENUM":
                allowed = ENUMS[(table, col)]
                cond = f"{col} IS NOT NULL AND lower({col}) NOT IN ({', '.join(repr(a.lower()) for a in allowed)})"
            elif rule == "LENGTH":
                cond = f"length({col}) > {LENGTHS[table][col]}"
            else:
                cond = "threshold < 1"
            parts.append(f"SELECT '{table}' AS table_name, {key or 'CAST(' + '#FIRST#' + ' AS VARCHAR)'} AS row_key, "
                         f"'{col}' AS column_name, '{rule}' AS rule FROM {table} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


_FIRST_COLUMN = {"users": "user_id", "customer_profiles": "user_id", "sale_headers": "sale_id",
                 "publishers": "publisher_id", "books": "isbn", "authors": "author_id",
                 "publisher_orders": "order_id"}


def _first_col_sql(sql: str) -> str:
    out = []
    for line in sql.split("\n"):
        for table, col in _FIRST_COLUMN.items():
            if f"FROM {table} WHERE" in line:
                line = line.replace("#FIRST#", col)
        out.append(line)
    return "\n".join(out)


CHECK_COLUMNS_SQL = _first_col_sql(_check_columns_sql())

CHECK_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{name}' AS key_name, "
    f"concat_ws('|', {', '.join(('lower(' + c + ')') if low else ('CAST(' + c + ' AS VARCHAR)') for c in cols)}) "
    f"AS key_value, COUNT(*)::BIGINT AS copies FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} "
    f"GROUP BY 3 HAVING COUNT(*) >= 2"
    for t, name, cols, low in key_checks())

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*)::BIGINT AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {c}"
    for t, c, p, pc in FOREIGN_KEYS)
