"""Socket address parsing, watched ports and IPv4 arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    get,
    length,
    split,
    substring,
    substring_index,
    when,
)

# Remote administration, file sharing and database ports:
# SSH, Telnet, SMB, SQL Server, MySQL, RDP, PostgreSQL and VNC.
WATCHED_PORTS = (22, 23, 445, 1433, 3306, 3389, 5432, 5900)

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"


def extract_port(address: Column) -> Column:
    """Return the substring after the last colon, or null if there is no colon."""
    return when(address.contains(":"), substring_index(address, ":", -1))


def host_of(address: Column) -> Column:
    """Return the substring before the last colon, or null if there is no colon."""
    return substring(address, 1, length(address) - length(extract_port(address)) - 1)


def on_ports(address: Column, ports: Sequence[int] = WATCHED_PORTS) -> Column:
    """Check the port against `ports` by exact string match: ':022' and ':2222' do not match 22."""
    return extract_port(address).isin([str(port) for port in ports])


def ipv4_number(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer, or null if it is invalid."""
    octets = split(address, r"\.")
    ip_number = sum(
        get(octets, i).try_cast("bigint") * 256 ** (3 - i) for i in range(4)
    )
    return when(address.rlike(_IPV4_PATTERN), ip_number)


def network_prefix(ip_number: Column, prefix_length: Column) -> Column:
    """Return the leading `prefix_length` bits of an integer IPv4 address."""
    return call_function("shiftright", ip_number, 32 - prefix_length)
