"""Declared schemas of the shop's tables.

Ids are BIGINT, money DECIMAL(10,2), times TIMESTAMP without zone, counts INT.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(10, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SHOP_SCHEMAS: dict[str, StructType] = {
    "publishers": _schema(("publisher_id", LongType()), ("name", StringType()),
                          ("address", StringType()), ("telephone", StringType())),
    "authors": _schema(("author_id", LongType()), ("author_name", StringType())),
    "books": _schema(("isbn", StringType()), ("title", StringType()), ("publisher_id", LongType()),
                     ("publication_year", IntegerType()), ("selling_price", MONEY),
                     ("category", StringType()), ("quantity_in_stock", IntegerType()),
                     ("threshold", IntegerType())),
    "book_authors": _schema(("isbn", StringType()), ("author_id", LongType())),
    "users": _schema(("user_id", LongType()), ("username", StringType()), ("first_name", StringType()),
                     ("last_name", StringType()), ("email", StringType()), ("role", StringType())),
    "customer_profiles": _schema(("user_id", LongType()), ("phone_number", StringType()),
                                 ("shipping_address", StringType())),
    "sale_headers": _schema(("sale_id", LongType()), ("sale_date", TimestampNTZType()),
                            ("total_price", MONEY), ("user_id", LongType()),
                            ("payment_method", StringType()), ("last_four_digits", StringType()),
                            ("expiry_date", StringType())),
    "sale_items": _schema(("sale_id", LongType()), ("isbn", StringType()), ("quantity", IntegerType()),
                          ("price", MONEY)),
    "publisher_orders": _schema(("order_id", LongType()), ("isbn", StringType()),
                                ("quantity_ordered", IntegerType()), ("order_date", TimestampNTZType()),
                                ("status", StringType()), ("confirmed_date", TimestampNTZType())),
    "shopping_cart": _schema(("user_id", LongType()), ("isbn", StringType()), ("quantity", IntegerType())),
    "stock_movements": _schema(("seq", LongType()), ("ts", TimestampNTZType()), ("isbn", StringType()),
                               ("kind", StringType()), ("quantity", IntegerType())),
    "api_requests": _schema(("seq", LongType()), ("ts", TimestampNTZType()), ("method", StringType()),
                            ("path", StringType()), ("query_string", StringType()),
                            ("content_type", StringType()), ("body", StringType()),
                            ("authorization", StringType()), ("claim_user_id", LongType()),
                            ("claim_role", StringType()), ("claim_exp", LongType()),
                            ("signature_ok", BooleanType())),
}

# Tables the shop writes but does not ship as input.
REVOKED_TOKENS = _schema(("id", LongType()), ("token", StringType()),
                         ("expires_at", TimestampNTZType()), ("created_at", TimestampNTZType()))

# The ten relational tables of the shop (the two logs are not among them).
RELATIONAL_TABLES = ["users", "customer_profiles", "sale_headers", "publishers", "books",
                     "shopping_cart", "sale_items", "authors", "book_authors", "publisher_orders"]

# Key columns per table: the primary key, composite where the table is a link.
PRIMARY_KEYS: dict[str, list[str]] = {
    "users": ["user_id"],
    "customer_profiles": ["user_id"],
    "sale_headers": ["sale_id"],
    "publishers": ["publisher_id"],
    "books": ["isbn"],
    "shopping_cart": ["user_id", "isbn"],
    "sale_items": ["sale_id", "isbn"],
    "authors": ["author_id"],
    "book_authors": ["isbn", "author_id"],
    "publisher_orders": ["order_id"],
    "stock_movements": ["seq"],
    "api_requests": ["seq"],
}

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("customer_profiles", "user_id", "users", "user_id"),
    ("sale_headers", "user_id", "users", "user_id"),
    ("shopping_cart", "user_id", "users", "user_id"),
    ("books", "publisher_id", "publishers", "publisher_id"),
    ("shopping_cart", "isbn", "books", "isbn"),
    ("sale_items", "isbn", "books", "isbn"),
    ("book_authors", "isbn", "books", "isbn"),
    ("publisher_orders", "isbn", "books", "isbn"),
    ("sale_items", "sale_id", "sale_headers", "sale_id"),
    ("book_authors", "author_id", "authors", "author_id"),
]

# The five shop categories, spelled as the shop stores them.
CATEGORIES = ["Science", "Art", "Religion", "History", "Geography"]
ROLES = ["ADMIN", "CUSTOMER"]
ORDER_STATUSES = ["Pending", "Confirmed"]
