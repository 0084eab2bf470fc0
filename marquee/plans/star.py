"""A star schema for BI tools: dimensions of the silver bridges with lasting member ids.

Tables: `dimension_<name>` (member_id, member) and `links_<name>` (show_id,
member_id) for each dimension, and `star_titles`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import key
from marquee.plans.silver import StoredSilver
from marquee.plans.store import TableStore

MEMBER_IDS = "member_ids"
# Dimension, model table and its column.
DIMENSIONS = (("director", "directors", "director_cleaned"), ("performer", "cast", "cast"), ("country", "countries", "country"), ("genre", "genres", "genre"))


def member_ids(names: DataFrame, store: TableStore) -> DataFrame:
    """Rows (dimension, member_key, member_id) of all names ever seen; new names get ids above all given before."""
    last = 0
    if store.has(MEMBER_IDS):
        known = store.read(MEMBER_IDS)
        names = names.join(known, ["dimension", "member_key"], "left_anti")
        last = known.agg(F.max("member_id")).first()[0] or 0
    if not store.has(MEMBER_IDS) or not names.isEmpty():
        store.append(names.withColumn("member_id", F.monotonically_increasing_id() + F.lit(last + 1)), MEMBER_IDS)
    return store.read(MEMBER_IDS)


def build_star(model: StoredSilver, lasting: TableStore, store: TableStore) -> DataFrame:
    """Write the star schema of a silver model; return its links with names: (show_id, dimension, member, member_id).

    The tables go to `store`, a folder of this model's own; member ids are kept in `lasting` for all models.

    Names that differ only in case or trailing spaces are one member, shown in
    the binary smallest spelling. A member keeps its id in later builds, also
    where its shown spelling changes. Raises if a link lacks its title or member.
    """
    bridges = {d: getattr(model, table).select("show_id", F.col(c).alias("member"), key(c).alias("member_key")) for d, table, c in DIMENSIONS}
    names = [b.select(F.lit(d).alias("dimension"), "member_key") for d, b in bridges.items()]
    ids = member_ids(reduce(DataFrame.union, names).distinct(), lasting)
    titles = store.put(model.titles, "star_titles")
    out = []
    for name, bridge in bridges.items():
        of = ids.where(F.col("dimension") == name).select("member_key", "member_id")
        spellings = bridge.groupBy("member_key").agg(F.min("member").alias("member"))
        members = store.put(spellings.join(of, "member_key").select("member_id", "member"), f"dimension_{name}")
        links = store.put(bridge.join(of, "member_key", "left").select("show_id", "member_id"), f"links_{name}")
        loose = links.join(members, "member_id", "left_anti").union(links.join(titles, "show_id", "left_anti").select("member_id", "show_id"))
        if not loose.isEmpty():
            raise ValueError(f"links_{name} has rows without a title or a member")
        out.append(links.join(members, "member_id").select("show_id", F.lit(name).alias("dimension"), "member", "member_id"))
    return reduce(DataFrame.union, out)
