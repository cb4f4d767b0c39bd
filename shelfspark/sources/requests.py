"""Parsing the shop's HTTP request log into typed columns.

Bodies are JSON or URL-encoded forms. Both become a map from field name to the
field's value as text, so every job reads request fields the same way:
strings unquoted, numbers and booleans as text, arrays and objects as compact
JSON, JSON null as NULL. A body that is not a JSON object, or a form that
repeats a key, has no field map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.tables import Shop

JSON_TYPE = "application/json"
FORM_TYPE = "application/x-www-form-urlencoded"

# Route prefixes whose following path segment is a key (an isbn, a category, an order id).
KEYED_SEGMENT_RE = r"^(.*?(?:/books/isbn/|/books/category/|/admin/books/|/reports/book-orders/))([^/]*)(.*)$"
# An order id is a key only when '/confirm' follows it.
ORDER_CONFIRM_RE = r"^(.*?/admin/orders/)([^/]*)(/confirm(?:/.*)?)$"


# A number outside strings, with everything before it since the last one.
BARE_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_fields(body: Column) -> Column:
    """map<string,string> of a JSON object body; NULL when unreadable or not an object.

    Numbers keep the text they were written with (12.50 stays 12.50).
    """
    # Spark reads one value and ignores text after it; inside an array such text is an error.
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    read = F.when((F.size(alone) == 1) & body.rlike(r"\}\s*\z"), alone[0])
    quoted = F.from_json(F.regexp_replace(body, BARE_NUMBER, '$1"$2"'), "map<string,string>", STRICT_JSON)
    written = F.transform_values(quoted, lambda key, text: F.when(text.rlike(r"^[\[{]"), read[key]).otherwise(text))
    return F.when(read.isNotNull(), written)


def _form_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(text), text)


def form_pairs(body: Column) -> Column:
    """array<struct<k,v>> of a URL-encoded form body, decoded, '+' read as a space."""
    parts = F.filter(F.split(body, "&"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _form_decode(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.instr(p, "=") > 0, _form_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
        .otherwise(F.lit("")).alias("v")))


def form_fields(body: Column) -> Column:
    """map<string,string> of a form body; NULL when a key repeats."""
    pairs = form_pairs(body)
    keys = F.transform(pairs, lambda s: s["k"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_entries(pairs))


def body_fields(body: Column, content_type: Column | None = None, json_only: bool = False) -> Column:
    """The body's field map: JSON when the content type says so (or `json_only`), else a form."""
    if json_only or content_type is None:
        return json_fields(body)
    return F.when(F.coalesce(content_type, F.lit("")).startswith(JSON_TYPE), json_fields(body)) \
        .otherwise(form_fields(body))


def route_parts(method: Column, path: Column) -> tuple[Column, Column]:
    """(route, path_key): the path with its key segment replaced by '{key}', and that segment."""
    keyed = path.rlike(KEYED_SEGMENT_RE)
    confirm = path.rlike(ORDER_CONFIRM_RE)
    key = (F.when(keyed, F.regexp_extract(path, KEYED_SEGMENT_RE, 2))
           .when(confirm, F.regexp_extract(path, ORDER_CONFIRM_RE, 2)))
    templated = (F.when(keyed, F.regexp_replace(path, KEYED_SEGMENT_RE, "$1{key}$3"))
                 .when(confirm, F.regexp_replace(path, ORDER_CONFIRM_RE, "$1{key}$3"))
                 .otherwise(path))
    return F.concat(method, F.lit(" "), templated), key


def typed_fields() -> Column:
    """The field map of a request's body by its content type; NULL when the body cannot be read."""
    ctype = F.coalesce(F.col("content_type"), F.lit(""))
    return (F.when(ctype.startswith(JSON_TYPE), json_fields(F.col("body")))
            .when(ctype.startswith(FORM_TYPE), form_fields(F.col("body"))))


def body_status(fields: Column) -> Column:
    return (F.when(F.col("body").isNull(), F.lit("NO_BODY")).when(fields.isNull(), F.lit("BAD_BODY"))
            .otherwise(F.lit("OK")))


def parse_api_requests(shop: Shop | None, requests: DataFrame | None = None) -> DataFrame:
    """One typed row per distinct seq: route, path key, caller, body status and field map.

    body_status is NO_BODY for a NULL body, BAD_BODY for unreadable JSON, a
    non-object, a form repeating a key or another content type, else OK.
    """
    requests = shop.requests() if requests is None else requests
    route, key = route_parts(F.col("method"), F.col("path"))
    parsed = requests.select("seq", "ts", route.alias("route"), key.alias("path_key"),
                             F.col("claim_user_id").alias("user_id"), "body", typed_fields().alias("_fields"))
    status = body_status(F.col("_fields"))
    return parsed.select("seq", "ts", "route", "path_key", "user_id", status.alias("body_status"),
                         F.when(status == "OK", F.col("_fields")).alias("fields"))


def write_parsed_requests(shop: Shop, out: str, quarantine: str) -> DataFrame:
    """Write the typed request table to `out` and the raw BAD_BODY rows, unchanged, to `quarantine`."""
    parsed = parse_api_requests(shop)
    parsed.write.mode("overwrite").parquet(out)
    typed = shop.spark.read.parquet(out)
    bad = typed.where(F.col("body_status") == "BAD_BODY").select("seq")
    shop.requests().join(bad, "seq", "left_semi").write.mode("overwrite").parquet(quarantine)
    return typed
