"""Cascading deletes and key updates along the nine references.

All references are declared ``ON DELETE CASCADE ON UPDATE CASCADE``. A delete
walks the tables in topological order: a child row goes when any of its
non-NULL foreign keys names a removed parent key. A NULL key matches nothing.
Removed keys are carried as DataFrames -- never collected -- and each level is
an anti join (what stays) and a semi join (which keys go next).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.sources.schema import TABLES, references_from, references_to, table
from chairside.sources.tables import ClinicTables
from chairside.sources.workspace import ensure_checkpoint_dir


def removed_keys(db: ClinicTables, start: str, keys: DataFrame,
                 materialize: bool = False, through: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Primary keys removed from each reached table when ``keys`` of ``start`` are deleted.

    ``keys`` has one column holding key values of ``start``. The result maps each
    table reached by the cascade (``start`` included) to a one-column DataFrame of
    its removed primary-key values.

    With ``materialize`` every level is computed once and saved as a reliable
    checkpoint in the shared folder before the next level reads it, so jobs that
    use the key sets several times (writing each table, listing the changes) do
    not recompute the chain and every level starts from a short plan. With
    ``through`` the walk stops after the named tables.
    """
    if materialize:
        ensure_checkpoint_dir(keys.sparkSession)

    def done(df: DataFrame) -> DataFrame:
        return df.checkpoint() if materialize else df

    start_key = table(start).key
    removed = {start: done(keys.select(F.col(keys.columns[0]).alias(start_key))
                           .where(F.col(start_key).isNotNull()).distinct())}
    order = [t.name for t in TABLES]
    for child in order[order.index(start) + 1:]:
        if through is not None and child not in through:
            continue
        hits = []
        for ref in [r for r in references_from(child) if r.parent in removed]:
            parent_key = table(ref.parent).key
            gone = removed[ref.parent].select(F.col(parent_key).alias(ref.column))
            hits.append(db.get(child).join(gone, ref.column, "left_semi").select(table(child).key))
        if hits:
            removed[child] = done(reduce(DataFrame.union, hits).distinct())
    return removed


#: Removed keys are marked in at most so many words of 64 bits, which every executor holds.
MARK_WORDS = 1 << 20


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``keys``, moving few of the rows that stay.

    Each key sets one of the marked bits by its hash. A row whose bit is not set stays
    where it is; only the others are compared with the keys themselves. ``keys`` is
    read several times and should be saved.
    """
    words = min(MARK_WORDS, keys.count() // 4 + 1)
    code = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(code, 6), F.lit(words)).alias("_word"), F.pmod(code, F.lit(64)).cast("int")
    marks = (keys.select(word, bit.alias("_bit")).groupBy("_word")
             .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks")))
    marked = rows.select("*", word).join(F.broadcast(marks), "_word", "left")
    listed = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    return (marked.where(~listed).select(*rows.columns)
            .unionByName(marked.where(listed).select(*rows.columns).join(keys, key, "left_anti")))


def apply_removals(db: ClinicTables, removed: dict[str, DataFrame], saved: bool = False) -> ClinicTables:
    """Drop every row whose primary key is listed in ``removed`` for its table.

    With ``saved`` keys (see :func:`removed_keys`) most rows that stay are not shuffled.
    """
    changes = {}
    for name, keys in removed.items():
        key = table(name).key
        changes[name] = without_keys(db.get(name), keys, key) if saved else db.get(name).join(keys, key, "left_anti")
    return db.with_tables(**changes)


def cascade_delete(db: ClinicTables, start: str, keys: DataFrame) -> ClinicTables:
    """Remove ``keys`` of table ``start`` and every row that depends on them."""
    return apply_removals(db, removed_keys(db, start, keys))


def delete_impact(db: ClinicTables, start: str, keys: DataFrame) -> DataFrame:
    """Rows per table before and after a cascading delete; changes nothing.

    Each table is scanned once: a left join against its removed keys (distinct,
    so no row multiplies) yields both counts in one aggregation.
    """
    removed = removed_keys(db, start, keys)
    frames = []
    for spec in TABLES:
        df = db.get(spec.name)
        if spec.name in removed:
            marked = df.select(spec.key).join(
                removed[spec.name].withColumn("_gone", F.lit(1)), spec.key, "left")
            counts = marked.agg(F.count(F.lit(1)).alias("rows_before"),
                                F.count_if(F.col("_gone").isNull()).alias("rows_after"))
        else:
            counts = df.agg(F.count(F.lit(1)).alias("rows_before")).withColumn(
                "rows_after", F.col("rows_before"))
        frames.append(counts.select(F.lit(spec.name).alias("table_name"), "rows_before", "rows_after"))
    return reduce(DataFrame.unionByName, frames)


class KeyCollision(ValueError):
    """A key mapping would merge two rows or collide with a key that keeps its value."""


def check_key_mapping(db: ClinicTables, name: str, mapping: DataFrame) -> None:
    """Reject a mapping that sends two old keys to one new key, or onto an unrenamed key.

    Runs two small counting jobs; nothing is written when it raises.
    """
    key = table(name).key
    m = mapping.select("old_key", "new_key").where(F.col("old_key").isNotNull())
    merged = m.groupBy("new_key").agg(F.countDistinct("old_key").alias("n")).where(F.col("n") > 1)
    if merged.limit(1).count():
        raise KeyCollision(f"{name}: several old keys map to one new key")
    kept = db.get(name).select(F.col(key).alias("k")).join(
        m.select(F.col("old_key").alias("k")), "k", "left_anti")
    clash = kept.join(m.select(F.col("new_key").alias("k")), "k", "left_semi")
    if clash.limit(1).count():
        raise KeyCollision(f"{name}: a new key equals a key that is not renamed")


def cascade_update(db: ClinicTables, name: str, mapping: DataFrame) -> ClinicTables:
    """Rename primary keys of ``name`` (``old_key, new_key``) and rewrite every reference.

    One hop suffices: no foreign key is also a primary key. Unmatched and NULL
    references keep their value. Call :func:`check_key_mapping` first to reject
    collisions.
    """
    key = table(name).key
    m = mapping.select("old_key", "new_key").where(F.col("old_key").isNotNull())
    changes = {}

    def rewrite(df: DataFrame, column: str) -> DataFrame:
        renamed = df.join(m.withColumnRenamed("old_key", column), column, "left")
        return renamed.withColumn(column, F.coalesce("new_key", column)).drop("new_key").select(*df.columns)

    changes[name] = rewrite(db.get(name), key)
    for ref in references_to(name):
        changes[ref.child] = rewrite(changes.get(ref.child, db.get(ref.child)), ref.column)
    return db.with_tables(**changes)
