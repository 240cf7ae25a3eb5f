"""The star schema: seven dimensions, one bridge table and two fact tables."""

from dataclasses import replace

from tunemart.functions.epoch import DATE_PARTS
from tunemart.functions.keys import EVENT, LOCATION, SESSION, SONG, WIDE_KEYS, KeyScheme
from tunemart.schemas.tables import Table

# SCD Type 2 columns: a validity range in epoch milliseconds (null end while open) and a 1/0 current flag.
VALIDITY_DDL = "record_valid_from bigint, record_valid_to bigint, is_record_valid int"


class StarSchema:
    """Warehouse table definitions for a key scheme, which determines the ``*SK`` column type.

    Table and column names match those queried by existing dashboards. A schema ``inherited``
    from another loader keeps that loader's grain: a dimension has one row per surrogate key, even
    when two natural keys collide.
    """

    def __init__(self, keys: KeyScheme = WIDE_KEYS, inherited: bool = False) -> None:
        self.keys = keys
        self.inherited = inherited
        sk_type = keys.sql_type
        calendar_ddl = (
            "timestamp timestamp, timestamp_unix bigint, year int, month int, day int"
        )

        self.song_dim = Table(
            "SongDim", f"SongSK {sk_type}, artist string, song string", key=SONG
        )
        self.user_dim = Table(
            "UserDim",
            "userId bigint, firstName string, lastName string, gender string, "
            "registration_ts bigint, registration_city string, registration_zip string, "
            "registration_state string, registration_lon double, registration_lat double",
            key=("user_id",),
        )
        self.date_dim = Table(
            "DateDim", f"DateSK {sk_type}, {calendar_ddl}", key=("date_sk", *DATE_PARTS)
        )
        self.date_time_dim = Table(
            "DateTimeDim",
            f"DateTimeSK {sk_type}, {calendar_ddl}, hour int, minute int, second int",
            key=("date_time_sk", "timestamp"),
            clustered_by="timestamp_unix",
        )
        self.location_dim = Table(
            "LocationDim",
            f"LocationSK {sk_type}, city string, zip string, state string, lon double, lat double",
            key=LOCATION,
        )
        self.event_dim = Table(
            "EventDim",
            f"EventSK {sk_type}, userId bigint, itemInSession bigint, sessionId bigint, "
            "userAgent string, page string, auth string, method string, status int, "
            "level string, is_listen_event int",
            key=EVENT,
            clustered_by="session_id",
        )
        self.session_dim = Table(
            "SessionDim",
            f"SessionSK {sk_type}, sessionId bigint, userId bigint",
            key=SESSION,
            clustered_by="session_id",
        )
        self.bridge = Table(
            "EventSessionBridge",
            f"SessionSK {sk_type}, EventSK {sk_type}",
            key=("session_sk", "event_sk"),
            clustered_by="event_sk",
        )
        self.event_fact = Table(
            "EventFact",
            f"userId bigint, EventSK {sk_type}, DateTimeSK {sk_type}, DateSK {sk_type}, LocationSK {sk_type}, "
            f"SongSK {sk_type}, timestamp bigint, level string, duration double, is_moving int, "
            "consecutive_no_song int, is_first_listen_event int, is_last_listen_event int, "
            f"is_song_skipped int, next_listen_event_time_gap int, {VALIDITY_DDL}",
            key=("event_sk", "record_valid_from"),
            revisable=True,
            dated_by="timestamp",
        )
        self.session_fact = Table(
            "SessionFact",
            f"userId bigint, DateSK {sk_type}, DateTimeSK {sk_type}, session_start_ts bigint, "
            "session_end_ts bigint, level string, session_duration double, "
            f"primary_s_location {sk_type}, SessionSK {sk_type}, {VALIDITY_DDL}",
            key=("session_sk", "record_valid_from"),
            revisable=True,
        )

        # Working table outside the star schema. EventFact lacks a play's artist, coordinates and
        # natural key, which are needed to recompute its features when an adjacent play arrives. A
        # new play only affects plays whose next_ts is at or after its own ts, so clustering by
        # next_ts lets a batch skip all unaffected history.
        self.play_log = Table(
            "PlayLog",
            f"session_id bigint, item_in_session bigint, event_sk {sk_type}, song_sk {sk_type}, "
            f"location_sk {sk_type}, user_id bigint, ts bigint, level string, duration double, "
            "artist string, lon double, lat double, is_moving int, consecutive_no_song int, "
            "is_first_listen_event int, next_ts bigint",
            key=EVENT,
            revisable=True,
            clustered_by="next_ts",
        )
        # Each user's latest play has no next_ts, so it is stored separately for fast lookup.
        self.last_plays = Table(
            "LastPlays", self.play_log.ddl, key=("user_id",), revisable=True
        )

        if inherited:
            self.song_dim = replace(self.song_dim, key=("song_sk",))
            self.date_dim = replace(self.date_dim, key=("date_sk",))
            self.date_time_dim = replace(self.date_time_dim, key=("date_time_sk",))
            self.location_dim = replace(self.location_dim, key=("location_sk",))
            self.event_dim = replace(self.event_dim, key=("event_sk",))
            self.session_dim = replace(self.session_dim, key=("session_sk",))

    @property
    def working_tables(self) -> tuple[Table, ...]:
        """The tables used to update EventFact incrementally."""
        return (self.play_log, self.last_plays)

    @property
    def tables(self) -> tuple[Table, ...]:
        """The ten tables of the star schema."""
        return (
            self.song_dim,
            self.user_dim,
            self.date_dim,
            self.date_time_dim,
            self.location_dim,
            self.event_dim,
            self.session_dim,
            self.bridge,
            self.event_fact,
            self.session_fact,
        )

    @property
    def fact_dimensions(self) -> dict[Table, str]:
        """The dimensions referenced by EventFact, mapped to their join keys."""
        return {
            self.song_dim: "song_sk",
            self.user_dim: "user_id",
            self.location_dim: "location_sk",
            self.date_dim: "date_sk",
            self.date_time_dim: "date_time_sk",
            self.event_dim: "event_sk",
        }


STAR = StarSchema()

# SCD Type 2 session table from the legacy warehouse, with MD5 surrogate keys.
LEGACY_SESSION_FACTS = Table(
    "legacy_session_facts",
    "session_sk string, user_id bigint, date_sk string, date_time_sk string, "
    "session_start_ts bigint, session_end_ts bigint, level string, session_duration double, "
    f"primary_s_location string, {VALIDITY_DDL}",
)
