"""Approximate jobs checked against exact answers; the forecast against held-out months."""

from __future__ import annotations

from shelfspark.operators import analytics
from shelfspark.sources.tables import Shop
from shelfspark.testing import duckdb_rows


def test_distinct_buyers_within_five_percent(spark, sf001):
    got = {r.isbn: r.buyers_estimate for r in analytics.approx_distinct_buyers(Shop(spark, sf001)).collect()}
    _, exact = duckdb_rows(sf001, analytics.APPROX_DISTINCT_BUYERS_SQL)
    assert set(got) == {isbn for isbn, _ in exact}
    for isbn, n in exact:
        assert abs(got[isbn] - n) <= 0.05 * n


def test_top_books_bounds(spark, sf001):
    got = {r.isbn: r.copies_estimate for r in analytics.approx_top_books(Shop(spark, sf001)).collect()}
    _, rows = duckdb_rows(sf001, "SELECT isbn, SUM(quantity) FROM sale_items WHERE isbn IS NOT NULL GROUP BY isbn")
    exact = {isbn: int(c) for isbn, c in rows}
    total = sum(exact.values())
    for isbn, c in exact.items():
        if c >= 0.01 * total:
            assert isbn in got
        if c < 0.005 * total:
            assert isbn not in got
    for isbn, est in got.items():
        assert abs(est - exact[isbn]) <= 0.001 * total


def test_top_books_small_capacity_still_bounded(spark, sf001):
    # A tiny summary forces many evictions; the error bound must still hold.
    got = {r.isbn: r.copies_estimate for r in analytics.approx_top_books(Shop(spark, sf001), capacity=250).collect()}
    _, rows = duckdb_rows(sf001, "SELECT isbn, SUM(quantity) FROM sale_items WHERE isbn IS NOT NULL GROUP BY isbn")
    exact = {isbn: int(c) for isbn, c in rows}
    total = sum(exact.values())
    assert all(exact[i] - total / 251 <= e <= exact[i] for i, e in got.items())


def test_quantiles_are_ranked_values(spark, sf001):
    got = {r.month: r for r in analytics.approx_sale_value_quantiles(Shop(spark, sf001)).collect()}
    _, rows = duckdb_rows(sf001, "SELECT strftime(sale_date, '%Y-%m'), list(total_price::DOUBLE ORDER BY total_price) "
                                 "FROM sale_headers GROUP BY 1")
    assert set(got) == {m for m, _ in rows}
    for month, values in rows:
        n = len(values)
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n for r in ranks), (month, q)


def test_forecast_beats_last_month(spark, sf001):
    row = analytics.forecast_error(Shop(spark, sf001), "2024-10-01").collect()[0]
    assert row.model_mae <= row.naive_mae


def test_forecast_is_non_negative_and_covers_sold_books(spark, sf001):
    got = analytics.forecast_book_demand(Shop(spark, sf001)).collect()
    _, rows = duckdb_rows(sf001, "SELECT DISTINCT i.isbn FROM sale_items i JOIN sale_headers USING (sale_id) "
                                 "WHERE i.isbn IN (SELECT isbn FROM books)")
    assert {r.isbn for r in got} == {r[0] for r in rows}
    assert all(r.predicted_copies >= 0 for r in got)
