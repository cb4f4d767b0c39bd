"""Merged accounts against groups found by a plain loop."""

import os

from pyspark.sql import functions as F

from shelfspark.functions.groups import linked_groups
from shelfspark.operators.duplicates import merge_duplicate_accounts
from shelfspark.sources.tables import Shop
from shelfspark.testing import make_shop


def plain_groups(users):
    first = {u.user_id: u.user_id for u in users}

    def find(i):
        while first[i] != i:
            i = first[i]
        return i

    holders = {}
    for u in users:
        for kind, value in (("username", u.username), ("email", u.email)):
            if (value or "").strip(" "):
                other = find(holders.setdefault((u.role, kind, value.lower()), u.user_id))
                low, high = sorted((find(u.user_id), other))
                first[high] = low
    return {i: find(i) for i in first if find(i) != i}


def test_against_a_plain_loop(spark, data_dir):
    shop = Shop(spark, os.path.join(data_dir, "sf0.01"))
    made = {name: table.checkpoint() for name, table in merge_duplicate_accounts(shop).items()}
    merged = {r.old_id: r.kept_id for r in made["outcomes"].collect()}
    assert merged and merged == plain_groups(shop.users.collect())
    assert made["users"].count() == shop.users.count() - len(merged)
    sales = {r.sale_id: r.user_id for r in made["sale_headers"].collect()}
    assert sales == {r.sale_id: merged.get(r.user_id, r.user_id) for r in shop.sale_headers.collect()}
    assert made["shopping_cart"].agg(F.sum("quantity")).first() == shop.cart().agg(F.sum("quantity")).first()
    assert merge_duplicate_accounts(shop.with_tables(**{n: t for n, t in made.items() if n != "outcomes"}))["outcomes"].count() == 0


def test_what_a_kept_account_takes_over(spark):
    """Invented accounts: 1, 3 and 4 are linked in a chain, 2 has another role, and blanks link nothing."""
    users = [(1, "Ann", None, "Lee", None, "CUSTOMER"), (2, "ann", None, None, None, "ADMIN"), (3, "ANN", None, None, "a@x.org", "CUSTOMER"),
             (4, "other", "Anna", "Li", "A@X.ORG", "CUSTOMER"), (5, " ", None, None, " ", "CUSTOMER"), (6, " ", None, None, " ", "CUSTOMER")]
    shop = make_shop(spark, users=users, customer_profiles=[(4, "44", "d"), (3, "33", "c"), (3, "33", "c"), (9, "99", "z")],
                     shopping_cart=[(1, "a", 1), (3, "a", 2), (3, "a", 2), (9, "a", 5)])
    made = merge_duplicate_accounts(shop)
    assert sorted(map(tuple, made["outcomes"].collect())) == [(3, 1), (4, 1)]
    assert (1, "Ann", "Anna", "Lee", "a@x.org", "CUSTOMER") in set(map(tuple, made["users"].collect()))
    assert sorted(map(tuple, made["customer_profiles"].collect())) == [(1, "33", "c"), (9, "99", "z")]
    assert sorted(map(tuple, made["shopping_cart"].collect())) == [(1, "a", 3), (9, "a", 5)]


def test_long_chains(spark):
    links = spark.range(300).selectExpr("(id * 7) % 300 AS id", "explode(array((id * 7) % 300, (id * 7) % 300 + 1)) AS key")
    assert {r["first"] for r in linked_groups(links).collect()} == {0}
    assert linked_groups(links.where("false")).count() == 0
