"""Surrogate keys.

A surrogate key is a pure function of the natural key, so facts need no dimension lookups and
every load, batch or streaming, produces the same values.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, md5, shiftleft, when, xxhash64

from tunemart.functions import epoch

# Natural key columns, in the order that existing warehouses concatenate them.
SONG = ("song", "artist")
EVENT = ("session_id", "item_in_session")
SESSION = ("user_id", "session_id")
LOCATION = ("city", "zip", "state", "lon", "lat")

_SESSION_BITS = 43
_ITEM_BITS = 20


class Entity(StrEnum):
    """The entity a surrogate key identifies. The two calendar entities are derived from ``ts``."""

    SONG = "song"
    EVENT = "event"
    SESSION = "session"
    LOCATION = "location"
    DATE = "date"
    DATE_TIME = "date_time"


NATURAL_KEYS = {
    Entity.SONG: SONG,
    Entity.EVENT: EVENT,
    Entity.SESSION: SESSION,
    Entity.LOCATION: LOCATION,
}


def key_text(entity: Entity) -> Column:
    """Build an event row's natural key in the legacy format: non-null parts joined by ``_``.

    Numbers use Spark's string formatting. Keys are ambiguous: ('a_b', 'c') and ('a', 'b_c') collide.
    """
    if entity is Entity.DATE:
        parts = epoch.date_parts("ts").values()
    elif entity is Entity.DATE_TIME:
        parts = epoch.date_time_parts("ts").values()
    else:
        parts = map(col, NATURAL_KEYS[entity])
    return concat_ws("_", *(part.cast("string") for part in parts))


def murmur3_key(text: Column) -> Column:
    """Return the signed 32-bit Murmur3 hash of a key string, cast to bigint."""
    return F.hash(text).cast("bigint")


def _wide_key(entity: Entity) -> Column:
    if entity is Entity.DATE:
        return epoch.epoch_day("ts")
    if entity is Entity.DATE_TIME:
        return epoch.epoch_second("ts")
    parts = [col(name) for name in NATURAL_KEYS[entity]]
    # xxhash64 skips nulls, so their positions are hashed too.
    hashed = xxhash64(*parts, *(part.isNull() for part in parts))
    if entity is not Entity.EVENT:
        return hashed
    session, item = parts
    in_range = session.between(0, 2**_SESSION_BITS - 1) & item.between(
        0, 2**_ITEM_BITS - 1
    )
    negative_hash = hashed.bitwiseOR(lit(-(2**63)))
    return when(in_range, shiftleft(session, _ITEM_BITS) + item).otherwise(
        negative_hash
    )


@dataclass(frozen=True)
class KeyScheme:
    """A strategy for deriving surrogate keys from natural keys."""

    name: str
    sql_type: str
    derive: Callable[[Entity], Column]

    def of(self, entity: Entity) -> Column:
        """Return an event row's surrogate key for ``entity``, aliased as ``<entity>_sk``."""
        return self.derive(entity).alias(f"{entity}_sk")


# The default scheme. Even 64-bit hashes collide among billions of events, so days, seconds and
# events are encoded directly, which also keeps their keys in time order for range pruning. Songs,
# locations, sessions and events with out-of-range IDs use a 64-bit hash.
WIDE_KEYS = KeyScheme("wide", "bigint", _wide_key)

# Schemes used by existing warehouses. 32-bit collisions become likely at about 77,000 rows.
MURMUR3_KEYS = KeyScheme(
    "murmur3", "bigint", lambda entity: murmur3_key(key_text(entity))
)
MD5_KEYS = KeyScheme("md5", "string", lambda entity: md5(key_text(entity)))

KEY_SCHEMES = {scheme.name: scheme for scheme in (WIDE_KEYS, MURMUR3_KEYS, MD5_KEYS)}
