"""Identity resolution: merge addresses that belong to the same person or organisation.

Display names are easily spoofed, so a name match alone never merges addresses. A name is used only
if it comes from non-spam email, one of its words appears in the address, and other evidence
supports the match. Two addresses are merged if they

- are identical apart from a `+tag`;
- both use the name of the organisation that owns their domain;
- have the same personal name and local part on hosts of the same organisation; or
- have the same personal name and share a mutual contact.

Each rule produces a match key, and each connected component over those keys is one identity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.addresses import (
    display_name,
    extract_hosts,
    strip_plus_tags,
    organisation,
)
from postroom.functions.labels import has_label
from postroom.functions.text import (
    ColumnOrName,
    ascii_lower,
    split_distinct_items,
    is_single_item,
)
from postroom.graph.contacts import build_contact_edges
from postroom.graph.contraction import symmetrize_edges, connected_components_by_key
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize
from postroom.scale.windows import first_per_key

# Shorter words in a name, such as initials, match addresses by chance.
MIN_WORD_LENGTH = 3


def _select_validated_names(emails: DataFrame) -> DataFrame:
    """Return each address's most frequent display name among those that match the address."""

    def contains_name_word(text_expr: str) -> str:
        return f"exists(words, w -> length(w) >= {MIN_WORD_LENGTH} AND contains({text_expr}, w))"

    name_counts = (
        filter_without_pushdown(
            emails.filter(~has_label("SPAM")), is_single_item("from_addr")
        )
        .groupBy(F.col("from_addr").alias("address"), "raw_from")
        .count()
        .groupBy("address", display_name("raw_from").alias("display_name"))
        .agg(F.expr("sum(count) AS uses"))
    )
    words = F.regexp_extract_all(ascii_lower("display_name"), F.lit(r"\p{L}++"), 0)
    candidates = name_counts.withColumns(
        {
            "words": F.sort_array(words),
            "local_part": F.substring_index(strip_plus_tags("address"), "@", 1),
            "organisation": organisation(extract_hosts("address")),
        }
    ).withColumn(
        "corporate", F.expr(contains_name_word("substring_index(organisation, '.', 1)"))
    )
    is_personal = f"size(words) > 1 AND {contains_name_word('local_part')}"
    is_valid = F.expr(
        f"NOT contains(display_name, '@') AND (corporate OR {is_personal})"
    )
    order_by = [F.desc("uses"), "display_name"]
    return first_per_key(
        filter_without_pushdown(candidates, is_valid), ["address"], order_by
    )


def _build_match_keys(
    addresses: DataFrame, names: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build (`node`, `key`) rows; addresses that share a match key belong to the same identity."""
    personal_names = names.filter("NOT corporate")
    names_with_contacts = skew_aware_join(
        symmetrize_edges(contacts).toDF("address", "contact"),
        personal_names,
        "address",
        spread_by="contact",
    )

    def build_keys(df: DataFrame, key_type: str, *parts: ColumnOrName) -> DataFrame:
        return df.select("address", F.concat_ws(" ", F.lit(key_type), *parts)).toDF(
            "node", "key"
        )

    return (
        build_keys(addresses, "mailbox", strip_plus_tags("address"))
        .union(build_keys(names.filter("corporate"), "brand", "organisation"))
        .union(
            build_keys(
                personal_names, "colleague", "organisation", "local_part", "words"
            )
        )
        .union(build_keys(names_with_contacts, "friend", "contact", "words"))
    )


def resolve_contact_identities(emails: DataFrame) -> DataFrame:
    """Return every sender and recipient with its identity's ID (minimum address) and size.

    `display_name` is the address's own validated name, or null if it has none.
    """
    address_col = F.explode(
        split_distinct_items("from_addr", "to_addr", "cc", "bcc")
    ).alias("address")
    addresses = materialize(emails.select(address_col).distinct())
    names = materialize(_select_validated_names(emails))
    components = connected_components_by_key(
        _build_match_keys(addresses, names, materialize(build_contact_edges(emails)))
    )
    return (
        addresses.join(components, F.expr("address = node"), "left")
        .join(names.select("address", "display_name"), "address", "left")
        .selectExpr(
            "address",
            "coalesce(group_id, address) AS identity_id",
            "coalesce(group_size, 1) AS identity_size",
            "display_name",
        )
    )
