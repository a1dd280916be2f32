"""Expressions for IPv4 addresses, protocols and traffic volumes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32

# IANA protocol numbers that are reported by name.
PROTOCOL_NAMES = {1: "ICMP", 6: "TCP", 17: "UDP"}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(text: Column) -> Column:
    """Check whether `text` is a dotted-decimal IPv4 address: four octets in 0..255 without leading zeros."""
    return text.rlike(_IPV4)


def ipv4_to_long(address: Column | str) -> Column:
    """Convert a valid dotted-decimal IPv4 address to its unsigned 32-bit integer value."""
    number = F.substring_index(address, ".", 1).cast("long")
    for position in (2, 3, 4):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        number = F.shiftleft(number, 8) + octet.cast("int")
    return number


def long_to_ipv4(number: Column | str) -> Column:
    """Convert an integer IPv4 address to dotted-decimal notation."""
    octets = [
        F.shiftright(number, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    ]
    dot = F.lit(".")
    return F.concat(octets[0], dot, octets[1], dot, octets[2], dot, octets[3])


def network_address(address: Column | str, prefix_len: int) -> Column:
    """Return the dotted-decimal network address of `address` for an octet-aligned prefix length."""
    if prefix_len not in (0, 8, 16, 24, 32):
        raise ValueError(f"prefix_len must be 0, 8, 16, 24 or 32, not {prefix_len}")
    num_octets = prefix_len // 8
    if num_octets == 0:
        return F.lit("0.0.0.0")
    return F.concat(
        F.substring_index(address, ".", num_octets), F.lit(".0" * (4 - num_octets))
    )


def flow_key(src_ip: Column | str, dst_ip: Column | str) -> Column:
    """Build the `source-destination` message key, which routes each directed address pair to one partition."""
    return F.concat(src_ip, F.lit("-"), dst_ip)


def protocol_name(ip_proto: Column) -> Column:
    """Return the name of a well-known IP protocol, falling back to its number as a string."""
    name_cases = [
        F.when(ip_proto == number, name) for number, name in PROTOCOL_NAMES.items()
    ]
    return F.coalesce(*name_cases, ip_proto.cast("string"))


def bytes_to_bits(byte_count: Column) -> Column:
    """Convert a byte count to bits."""
    return byte_count * 8


def bits_per_second(byte_count: Column, seconds: Column | float) -> Column:
    """Compute the bit rate for `byte_count` bytes transferred in `seconds`."""
    return bytes_to_bits(byte_count.cast("double")) / seconds
