"""Parse inventory identifiers: hosts, storage paths, hardware, projects, operating systems and versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    instr,
    isnotnull,
    lit,
    lower,
    rtrim,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from rackledger.functions.text import ColumnOrName, as_column, fold, is_full_match

# A manufacturer or model with this prefix indicates a nested host (one that is itself a VM).
NESTED_HOST_PREFIX = "vmware"
# Substrings that identify the OS family in an operating system name.
WINDOWS_MARKER = "Windows"
LINUX_MARKER = "Red Hat"
# Values of a cluster's high-availability flag and their corresponding site types.
MONOSITE_FLAG, MONOSITE = "0", "Monosite"
BISITE_FLAG, BISITE = "1", "Bisite"
# Position (1-based) and length of the storage bay in a datastore address.
BAY_START, BAY_LENGTH = 21, 4
# Placeholder project ID for bookings without a project reference.
NO_PROJECT = "-"

_OCTET_PATTERN = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_UNASSIGNED_ADDRESS = "0.0.0.0"


def strip_domain(host: ColumnOrName) -> Column:
    """Return the hostname up to the first dot, or the whole string if it has no dot."""
    return substring_index(host, ".", 1)


def lacks_domain(host: ColumnOrName) -> Column:
    """Return whether a hostname is unqualified (contains no dot)."""
    return ~as_column(host).contains(".")


def host_key(host: ColumnOrName) -> Column:
    """Return the join key for hosts: the normalized hostname without its domain."""
    return fold(strip_domain(host))


def datastore_of(path: ColumnOrName) -> Column:
    """Extract the datastore from `[datastore] dir/file`; null if the first `]` is missing or precedes the first `[`."""
    open_pos = instr(path, "[")
    close_pos = instr(path, "]")
    return when(
        close_pos > open_pos, substr(substring_index(path, "]", 1), open_pos + 1)
    )


def storage_bay(address: ColumnOrName) -> Column:
    """Extract the storage bay from a datastore address; truncated or empty if the address is too short."""
    return substring(address, BAY_START, BAY_LENGTH)


def vendor(manufacturer: ColumnOrName) -> Column:
    """Extract the first word of a physical host's manufacturer."""
    return when(_is_physical(manufacturer), substring_index(manufacturer, " ", 1))


def model_suffix(model: ColumnOrName) -> Column:
    """Extract the suffix after the last dash of a physical host's model, usually its generation."""
    return when(_is_physical(model), substring_index(model, "-", -1))


def _is_physical(description: ColumnOrName) -> Column:
    return ~lower(description).startswith(NESTED_HOST_PREFIX)


def project_id(project_ref: ColumnOrName) -> Column:
    """Extract the `project-lot` suffix from `site-env-role-project-lot`.

    A reference with exactly three segments is already a project ID. Null maps to `NO_PROJECT`; references with
    one, two or four segments cannot be parsed and return null.
    """
    trimmed = rtrim(project_ref)
    segments = split(trimmed, "-", 4)
    suffix = get(segments, 3)
    return (
        when(trimmed.isNull(), NO_PROJECT)
        .when(suffix.contains("-"), suffix)
        .when(size(segments) == 3, trimmed)
    )


def site_type(high_availability: ColumnOrName) -> Column:
    """Map a cluster's high-availability flag to `MONOSITE` (one site) or `BISITE` (two); null for an unknown flag."""
    flag = rtrim(high_availability)
    return when(flag == MONOSITE_FLAG, MONOSITE).when(flag == BISITE_FLAG, BISITE)


def is_windows(os: ColumnOrName, fold_case: bool = True) -> Column:
    """Return whether an OS name contains "Windows". Case-insensitive by default."""
    return fold(os, fold_case).contains(fold(lit(WINDOWS_MARKER), fold_case))


def is_linux(os: ColumnOrName, fold_case: bool = True) -> Column:
    """Return whether an OS name contains the supported Linux distribution's name. Case-insensitive by default."""
    return fold(os, fold_case).contains(fold(lit(LINUX_MARKER), fold_case))


def os_family(os: ColumnOrName) -> Column:
    """Classify an OS name as `windows`, `linux` or `other`, in that order of precedence; null for null input."""
    return (
        when(is_windows(os), "windows")
        .when(is_linux(os), "linux")
        .when(isnotnull(os), "other")
    )


def criticality_level(criticality: ColumnOrName) -> Column:
    """Parse the level, from 1 (most critical) to 4, from the first character of a rating such as `2 - high`."""
    digit = substring(criticality, 1, 1)
    return when(digit.between("1", "4"), digit.try_cast("int"))


def ipv4_addresses(text: ColumnOrName) -> Column:
    """Extract the valid IPv4 addresses from a comma-separated list, excluding the unassigned address `0.0.0.0`."""
    candidates = transform(split(text, ","), lambda address: trim(address))
    pattern = rf"{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}"
    return F.filter(
        candidates,
        lambda address: is_full_match(address, pattern)
        & (address != _UNASSIGNED_ADDRESS),
    )


def version_numbers(version: ColumnOrName) -> Column:
    """Parse one to three dot-separated numbers into a zero-padded array of three; null for any other format."""
    trimmed = rtrim(version)
    components = F.slice(split(concat(trimmed, lit(".0.0")), r"\."), 1, 3)
    return when(
        is_full_match(trimmed, r"[0-9]{1,9}(\.[0-9]{1,9}){0,2}"),
        components.try_cast("array<int>"),
    )
