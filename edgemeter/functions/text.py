"""String helpers. Case conversion applies only to ASCII letters, as in host names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def strip_www(host: Column) -> Column:
    """Remove one leading `www.`."""
    return F.regexp_replace(host, r"^www\.", "")


def normalize_domain(domain: Column) -> Column:
    """Lowercase a domain, trim spaces, slashes and dots, and strip a leading `www.`."""
    return strip_www(F.btrim(ascii_lower(domain), F.lit(" /.")))


def normalize_country(country: Column) -> Column:
    """Normalize a country code to the country map's format: uppercase and double-quoted."""
    return F.concat(
        F.lit('"'), ascii_upper(F.regexp_replace(country, '[" ]', "")), F.lit('"')
    )


def to_tsv_line(*values: Column) -> Column:
    """Join values with tabs. Nulls become empty fields, and embedded separators become spaces."""
    fields = [F.coalesce(value.cast("string"), F.lit("")) for value in values]
    # Separators are rare, and checking for them is much cheaper than replacing them.
    text = F.concat(*fields)
    has_separator = text.contains("\t") | text.contains("\r") | text.contains("\n")
    cleaned = F.concat_ws(
        "\t", *(F.translate(field, "\t\r\n", "   ") for field in fields)
    )
    return F.when(has_separator, cleaned).otherwise(F.concat_ws("\t", *fields))


def uuid_from_hex(hex_digest: Column) -> Column:
    """Format the first 32 hex digits of a hash as a version 8 UUID (RFC 9562)."""
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
