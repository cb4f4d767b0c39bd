"""Access auditing and request-log statistics.

Every call to a protected route is classified by the first access rule that
refuses it, or OK. Revocation is the only rule with history: a token is revoked
by the first logout that passes every other rule, and every later call with
that token is refused. That first logout per token is a grouped minimum, so the
whole log is classified with one aggregation and one join, without replaying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.ordering import max_before
from shelfspark.sources.requests import route_parts
from shelfspark.sources.tables import Shop

LOGOUT_PATH = "/api/customer/logout"
PUBLIC_CUSTOMER_PATHS = ["/api/customer/register", "/api/customer/login"]
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def required_role() -> F.Column:
    path = F.col("path")
    return (F.when(path.startswith("/api/admin/"), F.lit("ADMIN"))
            .when(path.startswith("/api/customer/") & ~path.isin(*PUBLIC_CUSTOMER_PATHS), F.lit("CUSTOMER")))


def _with_base_status(req: DataFrame) -> DataFrame:
    """Add required_role, token and the verdict of every rule except revocation (`_base`)."""
    auth = F.col("authorization")
    req = req.select("*", required_role().alias("required_role"),
                     F.regexp_extract(auth, r"^[^ ]* ([^ ]*)", 1).alias("token"))
    no_token = auth.isNull() | ~auth.startswith("Bearer ")
    base = (F.when(no_token, F.lit("NO_TOKEN"))
            .when(~F.coalesce(F.col("signature_ok"), F.lit(False)) | (F.col("token") == ""), F.lit("INVALID"))
            .when(F.col("claim_exp").isNotNull() & (F.col("_epoch") >= F.col("claim_exp")), F.lit("EXPIRED"))
            .when(~F.coalesce(F.col("claim_role") == F.col("required_role"), F.lit(False)), F.lit("WRONG_ROLE"))
            .otherwise(F.lit("OK")))
    return (req.withColumn("_epoch", F.expr(f"timestampdiff(SECOND, {EPOCH}, ts)"))
            .withColumn("_base", F.when(F.col("required_role").isNotNull(), base)).drop("_epoch"))


def audited_requests(shop: Shop, requests: DataFrame | None = None, routes: F.Column | None = None) -> DataFrame:
    """Distinct requests with required_role, token and access status; public routes keep NULLs.

    `routes` restricts the result to some requests. It is applied to the raw
    rows before redelivered copies are dropped (copies are identical), so it
    reaches the Parquet scan; revocations still come from every logout in the log.
    """
    raw = shop.table("api_requests") if requests is None else requests
    main = _with_base_status((raw.where(routes) if routes is not None else raw).dropDuplicates(["seq"]))
    logouts = _with_base_status(raw.where((F.col("method") == "POST") & (F.col("path") == LOGOUT_PATH))
                                .dropDuplicates(["seq"]))
    revocations = (logouts.where(F.col("_base") == "OK")
                   .groupBy("token").agg(F.min("seq").alias("_revoked_after")))
    prior = shop.revoked_tokens()
    if prior is not None:
        # Tokens revoked before this log refuse every call in it.
        revocations = (revocations.unionByName(prior.select("token", F.lit(-(1 << 62)).cast("long")
                                                            .alias("_revoked_after")))
                       .groupBy("token").agg(F.min("_revoked_after").alias("_revoked_after")))
    status = (F.when(F.col("required_role").isNull(), F.lit(None))
              .when(F.col("_base") == "NO_TOKEN", F.col("_base"))
              .when(F.col("seq") > F.col("_revoked_after"), F.lit("REVOKED"))
              .otherwise(F.col("_base")))
    # Only protected calls with a token can be revoked; the others would all meet under one key.
    revocable = F.col("required_role").isNotNull() & F.col("token").isNotNull() & (F.col("token") != "")
    others = main.where(~F.coalesce(revocable, F.lit(False))).withColumn("_revoked_after", F.lit(None).cast("bigint"))
    return (main.where(revocable).join(revocations, "token", "left").unionByName(others)
            .withColumn("status", status)
            .drop("_base", "_revoked_after"))


def route_filter(method: str, path: str | None = None, prefix: str | None = None) -> F.Column:
    cond = F.col("method") == method
    return cond & (F.col("path") == path) if path is not None else cond & F.col("path").startswith(prefix)


def ok_requests(shop: Shop, method: str, path: str | None = None, prefix: str | None = None) -> DataFrame:
    """Distinct requests of one route that pass the access rules.

    The route filter reaches the scan; revocations come from logouts anywhere in the log.
    """
    return audited_requests(shop, routes=route_filter(method, path, prefix)).where(F.col("status") == "OK")


def audit_access(shop: Shop) -> DataFrame:
    """One row per distinct call to a protected route with the access rule's verdict."""
    return (audited_requests(shop).where(F.col("required_role").isNotNull())
            .select("seq", F.col("claim_user_id").alias("user_id"), "required_role", "status"))


def route_traffic_daily(shop: Shop) -> DataFrame:
    """Daily requests per templated route, with distinct callers and refused calls."""
    route, _ = route_parts(F.col("method"), F.col("path"))
    audited = audited_requests(shop)
    return (audited.groupBy(F.to_date("ts").alias("day"), route.alias("route"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("claim_user_id").alias("callers"),
                 F.count(F.when(F.col("status").isNotNull() & (F.col("status") != "OK"), 1)).alias("refused")))


def _late_flags(log: DataFrame) -> DataFrame:
    """Distinct seqs of a log with copies counted and a late flag (ts before an earlier seq's ts)."""
    per_seq = log.groupBy("seq").agg(F.first("ts").alias("ts"), F.count(F.lit(1)).alias("copies"))
    return (max_before(per_seq, "seq", "ts", "_prev_max")
            .withColumn("late", F.coalesce(F.col("ts") < F.col("_prev_max"), F.lit(False))))


def request_log_quality(shop: Shop) -> DataFrame:
    """Per day: distinct requests, redelivered copies and late arrivals."""
    flagged = _late_flags(shop.table("api_requests").select("seq", "ts"))
    return (flagged.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
                 F.count(F.when(F.col("late"), 1)).alias("late")))


REQUEST_LOG_QUALITY_SQL = """
WITH r AS (SELECT seq, any_value(ts) AS ts, COUNT(*) AS copies FROM api_requests GROUP BY seq),
f AS (SELECT *, ts < MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late FROM r)
SELECT CAST(ts AS DATE) AS day, COUNT(*)::BIGINT AS requests, SUM(copies - 1)::BIGINT AS redelivered,
       COUNT(*) FILTER (WHERE late)::BIGINT AS late
FROM f GROUP BY 1
"""


def movement_log_quality(shop: Shop) -> DataFrame:
    """Per day: distinct movements, redelivered copies, late arrivals and unusable rows."""
    moves = shop.table("stock_movements")
    flagged = _late_flags(moves.select("seq", "ts"))
    known = shop.books.select("isbn")
    first = shop.movements().join(known.withColumn("_known", F.lit(True)), "isbn", "left")
    unusable = (first.select("seq", (F.col("_known").isNull() | F.col("quantity").isNull() | (F.col("quantity") < 0)
                                     | ~F.col("kind").isin("SALE", "RECEIPT", "SET")).alias("unusable")))
    return (flagged.join(unusable, "seq").groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("movements"), F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
                 F.count(F.when(F.col("late"), 1)).alias("late"),
                 F.count(F.when(F.col("unusable"), 1)).alias("unusable")))


MOVEMENT_LOG_QUALITY_SQL = """
WITH r AS (SELECT seq, any_value(ts) AS ts, any_value(isbn) AS isbn, any_value(kind) AS kind,
                  any_value(quantity) AS quantity, COUNT(*) AS copies FROM stock_movements GROUP BY seq),
f AS (SELECT *, ts < MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late,
             (isbn IS NULL OR isbn NOT IN (SELECT isbn FROM books) OR quantity IS NULL OR quantity < 0
              OR kind NOT IN ('SALE', 'RECEIPT', 'SET')) AS unusable FROM r)
SELECT CAST(ts AS DATE) AS day, COUNT(*)::BIGINT AS movements, SUM(copies - 1)::BIGINT AS redelivered,
       COUNT(*) FILTER (WHERE late)::BIGINT AS late, COUNT(*) FILTER (WHERE unusable)::BIGINT AS unusable
FROM f GROUP BY 1
"""


AUDIT_ACCESS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests),
a AS (SELECT *, CASE WHEN starts_with(path, '/api/admin/') THEN 'ADMIN'
                     WHEN starts_with(path, '/api/customer/')
                          AND path NOT IN ('/api/customer/register', '/api/customer/login') THEN 'CUSTOMER' END
                AS required_role,
             regexp_extract("authorization", '^[^ ]* ([^ ]*)', 1) AS token FROM r),
b AS (SELECT *, CASE WHEN "authorization" IS NULL OR NOT starts_with("authorization", 'Bearer ') THEN 'NO_TOKEN'
                     WHEN NOT coalesce(signature_ok, false) OR token = '' THEN 'INVALID'
                     WHEN claim_exp IS NOT NULL AND ts >= TIMESTAMP '1970-01-01' + to_seconds(claim_exp) THEN 'EXPIRED'
                     WHEN claim_role IS DISTINCT FROM required_role THEN 'WRONG_ROLE' ELSE 'OK' END AS base
      FROM a WHERE required_role IS NOT NULL),
rv AS (SELECT token, min(seq) AS rs FROM b WHERE method = 'POST' AND path = '/api/customer/logout' AND base = 'OK'
       GROUP BY token)
SELECT seq, claim_user_id AS user_id, required_role,
       CASE WHEN base = 'NO_TOKEN' THEN base WHEN seq > rv.rs THEN 'REVOKED' ELSE base END AS status
FROM b LEFT JOIN rv USING (token)
"""


def ok_calls_sql(method: str, path_regex: str) -> str:
    """DuckDB text selecting distinct access-checked calls of one route (a reference for tests)."""
    return (f"(SELECT x.* FROM ({AUDIT_ACCESS_SQL}) a JOIN (SELECT DISTINCT ON (seq) * FROM api_requests) x "
            f"USING (seq) WHERE a.status = 'OK' AND x.method = '{method}' AND regexp_matches(x.path, '{path_regex}'))")
