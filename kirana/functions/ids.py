"""Deterministic ids and routing: UUID version 5, CRC-32 shards, Murmur3 partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of sale event ids, and the standard DNS namespace used for charge ids.
EVENT_NAMESPACE = "7782aac0-a222-4e39-b4c2-579a4e050aed"
DNS_NAMESPACE = "6ba7b810-9dad-11d1-80b4-00c04fd430c8"


def _name_sha1(name: Column, namespace: str) -> Column:
    ns_bytes = F.unhex(F.lit(namespace.replace("-", "")))
    return F.sha1(F.concat(ns_bytes, F.encode(name, "UTF-8")))


def uuid5(name: Column, namespace: str = EVENT_NAMESPACE) -> Column:
    """RFC 4122 name-based (SHA-1, version 5) UUID of ``name``'s UTF-8 bytes.

    The first 16 bytes of the digest with the version nibble set to 5 and the
    variant bits set to 10, as lower-case hyphenated text.  Null stays null.
    """
    h = _name_sha1(name, namespace)
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    text = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12))
    return F.when(h.isNotNull(), text)


def charge_id(name: Column) -> Column:
    """``CHG-`` and the first 12 hex digits, upper-cased, of UUIDv5(DNS, name)."""
    return F.concat(F.lit("CHG-"), F.upper(F.substring(_name_sha1(name, DNS_NAMESPACE), 1, 12)))


def crc32_of(key: Column) -> Column:
    """Standard (zip) CRC-32 of the key's UTF-8 bytes, 0 to 4294967295."""
    return F.crc32(F.encode(key, "UTF-8"))


def shard_for(key: Column, shards: int = 4) -> Column:
    """Topic shard of a key: CRC-32 of its UTF-8 bytes modulo the shard count."""
    return (crc32_of(key) % F.lit(shards)).cast("int")


def event_key(customer_id: Column) -> Column:
    """Event key of a sale: its customer id, or the text ``None`` when it has none."""
    return F.coalesce(customer_id, F.lit("None"))


def hash_partition(key: Column, partitions: int) -> Column:
    """Spark's own hash partition of a key: pmod(Murmur3 x86_32 seed 42, n)."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")
