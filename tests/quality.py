"""Quality metrics for queries that have no single correct result.

Each metric takes a DuckDB connection with the snapshot's tables and the query output as `result`.
"""

from duckdb import DuckDBPyConnection

from postroom.catalog import render_sql
from postroom.models.queries import TRAINING_CUTOFF_MS


def fetch_one_row(db: DuckDBPyConnection, sql: str) -> tuple:
    (row,) = db.sql(sql).fetchall()
    return row


def area_under_curve(db: DuckDBPyConnection, label_expr: str) -> float:
    return fetch_one_row(
        db,
        f"""
        WITH ranked AS (
            SELECT {label_expr} AS positive,
                rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
            FROM result
        )
        SELECT (avg(place) FILTER (positive) - (count(*) FILTER (positive) + 1) / 2)
            / count(*) FILTER (NOT positive)
        FROM ranked
        """,
    )[0]


def category_accuracy(db: DuckDBPyConnection) -> float:
    is_correct = "CAST(given_category = predicted_category AS INT)"
    return fetch_one_row(db, f"SELECT avg({is_correct}) FROM result")[0]


def modularity(db: DuckDBPyConnection) -> float:
    return fetch_one_row(
        db,
        f"""
        WITH ends AS (
            SELECT unnest([a.community_id, b.community_id]) AS community,
                a.community_id = b.community_id AS inside, a_to_b + b_to_a AS weight
            FROM ({render_sql("mutual_contacts")})
            JOIN result AS a ON a.address = address_a
            JOIN result AS b ON b.address = address_b
        ), shares AS (SELECT *, weight / sum(weight) OVER () AS share FROM ends)
        SELECT sum(term) FROM (
            SELECT sum(if(inside, share, 0)) - sum(share) ** 2 AS term
            FROM shares GROUP BY community
        )
        """,
    )[0]


def segment_fit(db: DuckDBPyConnection) -> tuple[float, float]:
    """Return the fraction of senders nearest their own centroid and the unexplained variance ratio."""
    return fetch_one_row(
        db,
        """
        WITH axes AS (
            SELECT from_addr, segment, unnest(range(5)) AS axis, unnest([
                ln(num_emails), unread_share, important_share, sent_share, spam_share
            ]) AS raw
            FROM result
        ), scaled AS (
            SELECT *, coalesce((raw - avg(raw) OVER w) / nullif(stddev_pop(raw) OVER w, 0), 0) AS x
            FROM axes WINDOW w AS (PARTITION BY axis)
        ), means AS (SELECT segment AS candidate, axis, avg(x) AS mean FROM scaled GROUP BY ALL),
        distances AS (
            SELECT from_addr, segment = candidate AS own, candidate,
                sum((x - mean) ** 2) AS distance, sum(x ** 2) AS spread
            FROM scaled JOIN means USING (axis) GROUP BY ALL
        ), senders AS (
            SELECT min(distance) FILTER (own) AS own, min(distance) AS best, min(spread) AS spread
            FROM distances GROUP BY from_addr
        )
        SELECT avg(CAST(own <= best + 1e-9 AS INT)), sum(own) / sum(spread) FROM senders
        """,
    )


def forecast_error_ratio(db: DuckDBPyConnection) -> float:
    """Return the squared error relative to a baseline of per-weekday means over the prior 12 weeks."""
    return fetch_one_row(
        db,
        f"""
        WITH usual AS (
            SELECT from_2ld, isodow(day) AS weekday, count(*) / 12 AS mean
            FROM ({render_sql("mail_facts")})
            WHERE (SELECT CAST(min(date) AS DATE) FROM result) - day BETWEEN 1 AND 84
            GROUP BY ALL
        )
        SELECT sum((actual - forecast) ** 2) / sum((actual - coalesce(mean, 0)) ** 2)
        FROM (SELECT *, isodow(CAST(date AS DATE)) AS weekday FROM result)
        LEFT JOIN usual USING (from_2ld, weekday)
        """,
    )[0]


def suggestion_hit_rate(db: DuckDBPyConnection) -> float:
    """Return the fraction of users sending after the cutoff who email a suggested contact."""
    return fetch_one_row(
        db,
        f"""
        WITH later AS (
            SELECT address, unnest(recipients) AS recipient
            FROM (
                SELECT unnest(senders) AS address, recipients FROM ({render_sql("mail_facts")})
                WHERE coalesce(date_ts >= {TRAINING_CUTOFF_MS}, true)
            )
        )
        SELECT avg(CAST(hit AS INT))
        FROM (
            SELECT bool_or(recipient = suggestion) AS hit
            FROM result JOIN later USING (address) WHERE recipient != address GROUP BY address
        )
        """,
    )[0]
