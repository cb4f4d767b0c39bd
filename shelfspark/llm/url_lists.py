"""Judge captured web pages by URL lists as they stood on the day of each capture.

List entries are dated: an entry is put on a list, may change and may be taken off again.
They become validity periods, and every capture is judged by the entries that were active
when it was fetched. An entry names a domain (with all its subdomains) or a path there with
all that lies below it, such as example.com/blog or example.com/blog/2024.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.skew import spread_join

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)"


def host_of(url: str) -> Column:
    """The URL's host in lower case, without a final dot; empty when there is none."""
    return F.coalesce(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def active_periods(entries: DataFrame) -> DataFrame:
    """(entry, periods): when each entry was active, from dated rows (list_name, entry, action, listed_on).

    An action is `block`, `allow` or `remove`, and holds until the entry's next date on that
    list. Of several actions on one day, `remove` outranks `block`, and `block` outranks
    `allow`. Rows with a null or another action are left out, as are rows without an entry,
    list or date.
    """
    rank = F.element_at(F.create_map(F.lit("allow"), F.lit(1), F.lit("block"), F.lit(2), F.lit("remove"), F.lit(3)), F.col("action"))
    known = entries.where(F.col("action").isin("block", "allow", "remove")).select(
        "list_name", F.lower(F.trim("entry")).alias("entry"), F.col("listed_on").cast("date").alias("since"), rank.alias("rank"))
    # One row per list, entry and day, however often a row is repeated.
    daily = known.where("list_name is not null and entry is not null and since is not null").groupBy(
        "list_name", "entry", "since").agg(F.max("rank").alias("rank"))
    following = F.lead("since").over(Window.partitionBy("list_name", "entry").orderBy("since"))
    periods = daily.withColumn("until", following).where("rank < 3")
    return periods.groupBy("entry").agg(F.collect_list(F.struct("since", "until", "rank", "list_name")).alias("periods"))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_on") -> DataFrame:
    """Append verdict, list_name and entry to the captures.

    The longest active entry decides, `block` before `allow` and then the last list name. The
    verdict is `block` or `allow`, `unlisted` when no entry was active or the capture has no
    date, and `invalid` for a URL without a host. Input columns of the same names are replaced.
    """
    added = {"verdict", "list_name", "entry"}
    own = [c for c in captures.columns if c.lower() not in added]
    placed = captures.select(F.struct(*own).alias("row"), F.col(fetched).cast("date").alias("_day"), F.col(url).alias("_url"),
                             host_of(url).alias("_host"), F.lower(F.regexp_extract(url, PATH, 1)).alias("_path"))
    # A site is a host with as much of the path as the deepest entry has.
    deepest = entries.agg(F.greatest(F.max(F.size(F.split("entry", "/"))), F.lit(1)).alias("_deepest"))
    sections = F.filter(F.split("_path", "/"), lambda section: section != "")
    placed = (placed.crossJoin(F.broadcast(deepest))
              .withColumn("_site", F.concat_ws("/", "_host", F.slice(sections, F.lit(1), F.col("_deepest") - 1))))

    # Every start of the path, under every domain that the host lies in. Sites repeat, so they are made distinct first.
    parts = F.split("_site", "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sites = placed.where("_host <> ''").select("_site").distinct()
    names = (sites.select("_site", parts.alias("_parts"), F.explode(domains).alias("_domain"))
             .select("_site", F.explode(F.transform(F.sequence(F.lit(1), F.size("_parts")), lambda n: F.concat_ws(
                 "/", "_domain", F.slice("_parts", F.lit(2), n - 1)))).alias("entry")))
    listed = (spread_join(names, active_periods(entries), "entry", by="_site")
              .select("_site", F.transform("periods", lambda p: F.struct(
                  F.length("entry").alias("length"), p["rank"].alias("rank"), p["list_name"].alias("list_name"),
                  F.col("entry").alias("entry"), p["since"].alias("since"), p["until"].alias("until"))).alias("periods"))
              .groupBy("_site").agg(F.flatten(F.collect_list("periods")).alias("_periods")))

    day = F.col("_day")
    active = F.filter("_periods", lambda p: (p["since"] <= day) & (p["until"].isNull() | (day < p["until"])))
    judged = spread_join(placed, listed, "_site", by="_url", how="left").withColumn("_best", F.array_max(active))
    verdict = (F.when(F.col("_host") == "", "invalid").when(F.col("_best.rank") == 2, "block")
               .when(F.col("_best.rank") == 1, "allow").otherwise("unlisted"))
    return judged.select("row.*", verdict.alias("verdict"), F.col("_best.list_name").alias("list_name"),
                         F.col("_best.entry").alias("entry"))
