"""Saved consumer positions as text, such as ``0:30,1:33``.

Each entry is ``partition:next_offset``. Entries are separated by commas and
spaces around an entry are ignored. A valid entry is ASCII digits, a colon and
ASCII digits, with the partition fitting INT and the offset fitting BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_PATTERN = r"^[0-9]+:[0-9]+$"


def entry_partition(entry: Column) -> Column:
    """Partition number of a trimmed entry, null if absent or out of INT range."""
    return F.get(F.split(entry, ":"), 0).try_cast("int")


def entry_offset(entry: Column) -> Column:
    """Offset of a trimmed entry, null if absent or out of BIGINT range."""
    return F.get(F.split(entry, ":"), 1).try_cast("bigint")


def entry_is_valid(entry: Column) -> Column:
    """Whether a trimmed entry is ``digits:digits`` with both numbers in range."""
    return (
        entry.rlike(ENTRY_PATTERN)
        & entry_partition(entry).isNotNull()
        & entry_offset(entry).isNotNull()
    )


def format_positions(partition: str = "partition", position: str = "position") -> Column:
    """Aggregate expression joining ``partition:position`` entries in partition order."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(partition).alias("p"), F.col(position).alias("o"))))
    return F.array_join(
        F.transform(pairs, lambda x: F.concat(x["p"].cast("string"), F.lit(":"), x["o"].cast("string"))),
        ",",
    )
