"""Audits for surrogate key collisions and referential integrity between facts and dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    md5,
    sort_array,
    when,
)

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import epoch_day, epoch_second
from tunemart.functions.keys import (
    EVENT,
    LOCATION,
    NATURAL_KEYS,
    Entity,
    key_text,
    murmur3_key,
)
from tunemart.operators.joins import labelled_union, lookup_join, filter_new_rows
from tunemart.schemas.star import STAR, StarSchema
from tunemart.schemas.tables import Table
from tunemart.session import run_in_parallel
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import to_plays
from tunemart.warehouse.ledger import Snapshot


def compatible_keys(
    events: DataFrame, entities: Sequence[Entity] = tuple(Entity)
) -> DataFrame:
    """Return each distinct ``kind`` and ``key_text`` with its legacy MD5 and Murmur3 keys."""
    keys_by_entity = events.select(
        *(key_text(entity).alias(entity.value) for entity in entities)
    )
    key_texts = keys_by_entity.unpivot(
        [], keys_by_entity.columns, "kind", "key_text"
    ).distinct()
    return key_texts.withColumns(
        {"md5_key": md5("key_text"), "hash_key": murmur3_key(col("key_text"))}
    )


def key_collisions(
    events: DataFrame,
    entities: Sequence[Entity] = (Entity.SONG, Entity.EVENT, Entity.SESSION),
) -> DataFrame:
    """Return the 32-bit hash keys shared by multiple natural keys.

    A single entry in ``key_texts`` means the collision came from key concatenation, not hashing.
    """

    def get_key_texts(entity: Entity) -> DataFrame:
        natural_keys = events.select(*NATURAL_KEYS[entity]).distinct()
        return natural_keys.select(key_text(entity).alias("key_text"))

    return (
        labelled_union(
            {entity.value: get_key_texts(entity) for entity in entities}, "kind"
        )
        .groupBy("kind", murmur3_key(col("key_text")).alias("hash_key"))
        .agg(
            count("*").alias("natural_keys"),
            sort_array(collect_set("key_text")).alias("key_texts"),
        )
        .filter(col("natural_keys") > 1)
    )


def orphan_facts(listens: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per play and table (``missing_from``) where its foreign key would not match.

    Location and time keys are shared by many plays and are rarely missing. Finding the missing
    keys first lets plays join to small lookups instead of being shuffled once per dimension.
    """
    time_cols = {"day": epoch_day("ts"), "second": epoch_second("ts")}
    dim_keys = {
        STAR.location_dim: LOCATION,
        STAR.date_dim: ["day"],
        STAR.date_time_dim: ["second"],
    }

    def find_missing_keys(table: Table) -> DataFrame:
        listen_keys, view_keys = (
            log.withColumns(time_cols).select(*dim_keys[table]).distinct()
            for log in (listens, views)
        )
        return materialize(filter_new_rows(listen_keys, view_keys, dim_keys[table]))

    events = views.groupBy(*EVENT).agg(
        bool_or(all_not_null("user_id")).alias("has_user")
    )
    plays = to_plays(listens).select(*EVENT, *LOCATION, "ts", "user_id")
    plays = plays.join(events, list(EVENT), "left").withColumns(time_cols)
    orphan_conditions = {
        STAR.event_dim: isnull("has_user"),
        STAR.bridge: ~col("has_user").eqNullSafe(True),
        STAR.user_dim: isnull("user_id"),
    }
    missing_per_dim = run_in_parallel(
        listens.sparkSession, [partial(find_missing_keys, table) for table in dim_keys]
    )
    for (table, join_keys), missing_keys in zip(
        dim_keys.items(), missing_per_dim, strict=True
    ):
        flagged_keys = missing_keys.withColumn(table.name, lit(True))
        plays = lookup_join(
            plays,
            flagged_keys,
            join_keys,
            "left",
            listens.withColumns(time_cols),
            spread_by=EVENT,
        )
        orphan_conditions[table] = col(table.name)

    table_names = array(
        *(when(is_orphan, table.name) for table, is_orphan in orphan_conditions.items())
    )
    return plays.select(
        *EVENT, explode(array_compact(table_names)).alias("missing_from"), "ts"
    )


def integrity_report(snapshot: Snapshot, star: StarSchema = STAR) -> DataFrame:
    """Count rows, duplicate keys and orphaned facts for each dimension of the event fact table.

    ``shared_keys`` counts surrogate keys that appear in multiple dimension rows and would cause
    join fan-out. Both sides are aggregated to per-key counts before they are compared.
    """
    facts = snapshot.read(star.event_fact)

    def check_dimension(table: Table, key: str) -> DataFrame:
        sides = {
            "dimension": snapshot.read(table),
            "fact": facts.filter(all_not_null(key)),
        }
        key_counts = (
            labelled_union(sides, "side", key)
            .groupBy(key)
            .agg(*(count_if(col("side") == side).alias(side) for side in sides))
        )
        return key_counts.agg(
            F.sum("dimension").alias("row_count"),
            count_if(col("dimension") > 1).alias("shared_keys"),
            F.sum(when(col("dimension") == 0, col("fact"))).alias("orphaned_facts"),
        )

    checks = {
        table.name: check_dimension(table, key)
        for table, key in star.fact_dimensions.items()
    }
    return labelled_union(checks, "table_name").fillna(0)
