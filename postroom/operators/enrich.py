"""Derive addresses, hosts and domains from the six raw address headers without a shuffle."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.addresses import (
    ADDRESS_PATTERN,
    parse_addresses,
    extract_domains,
    extract_hosts,
)
from postroom.functions.text import split_items
from postroom.schemas import ADDRESS_HEADERS, derived_columns


@cache
def _build_projections(
    headers: tuple[str, ...], pattern: str
) -> tuple[dict[str, Column], ...]:
    """Build chained address, host and domain projections so each header is parsed only once."""
    addresses, hosts, domains = {}, {}, {}
    for header in headers:
        address_col, host_col, domain_col = derived_columns(header)
        addresses[address_col] = parse_addresses(f"raw_{header}", pattern)
        hosts[host_col] = extract_hosts(address_col)
        domains[domain_col] = extract_domains(host_col)
    return addresses, hosts, domains


def enrich_addresses(
    emails: DataFrame,
    headers: Sequence[str] = ADDRESS_HEADERS,
    pattern: str = ADDRESS_PATTERN,
) -> DataFrame:
    """Recompute each header's address, host and domain columns, using '' if it has no address."""
    for projection in _build_projections(tuple(headers), pattern):
        emails = emails.withColumns(projection)
    return emails


def _unpivot_non_empty_headers(emails: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{header}', raw_{header}" for header in ADDRESS_HEADERS)
    stack_expr = f"stack({len(ADDRESS_HEADERS)}, {stack_args}) AS (header, raw_value)"
    return emails.selectExpr("msg_id", stack_expr).filter("raw_value != ''")


def extract_addresses(emails: DataFrame, pattern: str = ADDRESS_PATTERN) -> DataFrame:
    """Explode the address headers into one row per address, with its position in the header."""
    addresses = split_items(parse_addresses("raw_value", pattern))
    return _unpivot_non_empty_headers(emails).select(
        "msg_id", "header", F.posexplode(addresses).alias("pos", "address")
    )


def find_unparseable_headers(
    emails: DataFrame, pattern: str = ADDRESS_PATTERN
) -> DataFrame:
    """Return non-empty address headers from which no address can be parsed."""
    return _unpivot_non_empty_headers(emails).filter(
        parse_addresses("raw_value", pattern) == ""
    )


def enrichment_audit(emails: DataFrame) -> DataFrame:
    """Compare the stored derived columns with recomputed values for each address header.

    `num_pending` counts rows not yet enriched, `num_wrong` counts rows whose stored values differ
    from the recomputed ones, and `num_discarded` counts unparseable headers.
    """
    stack_args = ", ".join(
        f"'{header}', raw_{header}, array({', '.join(derived_columns(header))})"
        for header in ADDRESS_HEADERS
    )
    # Unpivot all six headers into `raw_from` so they share the same parsing expressions.
    unpivoted = emails.selectExpr(
        f"stack({len(ADDRESS_HEADERS)}, {stack_args}) AS (header, raw_from, stored)"
    )
    mismatch_expr = "stored != array(from_addr, from_host, from_2ld)"
    return (
        enrich_addresses(unpivoted, ["from"])
        .groupBy("header")
        .agg(
            F.expr("count_if(raw_from != '') AS num_present"),
            F.expr("count_if(raw_from != '' AND from_addr = '') AS num_discarded"),
            F.expr(
                f"count_if({mismatch_expr} AND array_max(stored) = '') AS num_pending"
            ),
            F.expr(
                f"count_if({mismatch_expr} AND array_max(stored) != '') AS num_wrong"
            ),
        )
    )
