"""Parse address headers into comma-separated addresses, hosts and second-level domains.

Every step is a string-to-string transformation using built-in functions, so parsing stays within
whole-stage codegen. All quantifiers are possessive, so matching runs in linear time without growing
the stack, regardless of header length.
"""

from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName, as_column, ascii_lower

# Non-alphanumeric characters allowed in a local part. The quote is U+2019, not an ASCII apostrophe.
LOCAL_PART_SYMBOLS = ".!#$%&’*+/=?^_`{|}~-"


def _build_address_pattern(letters: str) -> str:
    # Java matches an enumerated character class with one table lookup, but checks ranges one by one.
    label_pattern = f"[{letters}{digits}-]++"
    return rf"[{letters}{digits}{LOCAL_PART_SYMBOLS}]++@{label_pattern}(?:\.{label_pattern})*+"


ADDRESS_PATTERN = _build_address_pattern(ascii_letters)

_LOWER_CASE_ADDRESS = _build_address_pattern(ascii_lowercase)
_WORD_PATTERN = r'[^\s<>():;",]++'
_NAME_PATTERN = r'[^<>():;",]*+'
_SIMPLE_HEADER_PATTERN = rf'\A(?:{_LOWER_CASE_ADDRESS}|(?:"[^"\\]*+")?+{_NAME_PATTERN}<{_LOWER_CASE_ADDRESS}>)\z'
_QUOTED_OR_UNCLOSED_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|(".*+)'
_NESTED_COMMENT_PATTERN = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
_ADDRESS_ENTRY_PATTERN = r"(?:[^,<]*+<)?+\s*+([^\s,>]++)[\s>]*+"
_IP_PREFIX_PATTERN = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"
_SUBDOMAIN_PATTERN = rf"(?<![^,])(?!{_IP_PREFIX_PATTERN})(?:[^.,]++\.(?=[^.,]++\.))++"
_GENERIC_SUFFIX_PATTERN = r"\.(?:ac|co|com|edu|gov|net|org)\.[^.]++\z"
_DISPLAY_NAME_PATTERN = (
    r'(?s)\A\s*+(?:"((?:[^"\\]++|\\.)*+)"|([^<(]*+)<|[^(]*+\(([^()]*+)\))?.*+'
)
_ENCODED_WORD_PATTERN = r"(?i)\A=\?utf-8\?b\?([^?]*+)\?=\z"


def _parse_header(header: Column, address_pattern: str) -> Column:
    """Return the header's addresses separated by commas, or '' if any entry is invalid."""
    # Replace each quoted string with two words, which can match a display name but not an address.
    unquoted = F.regexp_replace(header, _QUOTED_OR_UNCLOSED_PATTERN, " quoted name $1")
    without_comments = F.regexp_replace(unquoted, _NESTED_COMMENT_PATTERN, " ")
    entry_pattern = (
        rf"(?:{_NAME_PATTERN}<\s*+{address_pattern}\s*+>|\s*+{address_pattern})\s*+"
    )
    valid_header = F.regexp_extract(
        without_comments, rf"\A{entry_pattern}(?:,{entry_pattern})*+\z", 0
    )
    return F.regexp_replace(valid_header, _ADDRESS_ENTRY_PATTERN, "$1")


def parse_addresses(header: ColumnOrName, pattern: str = ADDRESS_PATTERN) -> Column:
    """Parse a header into lowercase, comma-separated addresses, preserving order and duplicates.

    A header is a comma-separated list of `address` or `name <address>` entries, with quoted strings
    and comments allowed around the addresses. Parsing is all-or-nothing: the result is '' if the
    header is null, is malformed, or contains an address that does not fully match `pattern` (a
    Java regular expression).
    """
    header = as_column(header)
    if pattern != ADDRESS_PATTERN:
        tokens = _parse_header(header, _WORD_PATTERN)
        all_valid = F.forall(
            F.split(tokens, ","), lambda token: token.rlike(rf"\A(?:{pattern})\z")
        )
        addresses = F.when(all_valid, F.lower(tokens))
    else:
        # Fast path: most headers contain a single lowercase address and need only one regex match.
        single_address = F.substring_index(F.substring_index(header, "<", -1), ">", 1)
        addresses = F.when(
            header.rlike(_SIMPLE_HEADER_PATTERN), single_address
        ).otherwise(ascii_lower(_parse_header(header, pattern)))
    return F.coalesce(addresses, F.lit(""))


def extract_hosts(addresses: ColumnOrName) -> Column:
    """Extract the host (the part after `@`) from each address in a comma-separated list."""
    addresses = as_column(addresses)
    return F.when(
        addresses.contains(","), F.regexp_replace(addresses, "[^@,]*+@([^,]*+)", "$1")
    ).otherwise(F.substring_index(addresses, "@", -1))


def is_ip_host(host: ColumnOrName) -> Column:
    """Check whether a host has an IPv4-like prefix: four dotted groups of one to three digits."""
    return as_column(host).rlike(rf"\A{_IP_PREFIX_PATTERN}")


def extract_domains(hosts: ColumnOrName) -> Column:
    """Extract the last two labels of each host in a comma-separated list; IP hosts are unchanged.

    No public suffix list is used, so `shop.example.co.uk` yields `co.uk`.
    """
    hosts = as_column(hosts)
    return (
        F.when(hosts.contains(","), F.regexp_replace(hosts, _SUBDOMAIN_PATTERN, ""))
        .when(is_ip_host(hosts), hosts)
        .otherwise(F.substring_index(hosts, ".", -2))
    )


def organisation(host: ColumnOrName) -> Column:
    """Return a host's registered domain: the last two labels, or three for suffixes like `co.uk`."""
    host = as_column(host)
    return (
        F.when(is_ip_host(host), host)
        .when(host.rlike(_GENERIC_SUFFIX_PATTERN), F.substring_index(host, ".", -3))
        .otherwise(F.substring_index(host, ".", -2))
    )


def display_name(header: ColumnOrName) -> Column:
    """Extract a single-address header's display name ('' if absent), decoding base64 UTF-8."""
    name = F.trim(F.regexp_replace(header, _DISPLAY_NAME_PATTERN, "$1$2$3"))
    name_bytes = F.try_to_binary(
        F.regexp_extract(name, _ENCODED_WORD_PATTERN, 1), F.lit("base64")
    )
    return F.coalesce(
        F.nullif(F.try_validate_utf8(name_bytes.cast("string")), F.lit("")), name
    )


def strip_plus_tags(addresses: ColumnOrName) -> Column:
    """Remove the `+tag` from each address in a comma-separated list."""
    return F.regexp_replace(addresses, r"\+[^@,]*+", "")
