"""The silver model: titles, id map and the four bridge tables.

`SilverModel` declares every table lazily from the current rows. Used as is,
a query computes just the tables it touches. `build_stored` writes the model
table by table into a `TableStore`, each step reading the stored tables of
the steps before it: lineage stays short, every input is scanned once, and
a report afterwards reads the stored tables instead of re-deriving them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import bridges, clean
from marquee.operators.bronze import current_rows
from marquee.plans.store import TableStore, input_fingerprint
from marquee.session import work_dir
from marquee.sources.tables import CatalogInputs, load_catalog, table_path

LIST_COLUMNS = ["director", "cast", "country", "listed_in"]

# Stored tables of the model, in the order they are built; faulty alias rules stop a build before it writes anything.
MODEL_TABLES = [
    "alias_rules",
    "current",
    "survivors",
    "mapped",
    "directors",
    "countries_split",
    "genre_pieces",
    "genres",
    "cast",
    "countries",
]
# The stored tables that each one is made from.
MADE_FROM = {
    "alias_rules": [],
    "current": [],
    "survivors": ["current"],
    "mapped": ["current", "survivors"],
    "directors": ["mapped", "alias_rules"],
    "countries_split": ["mapped"],
    "genre_pieces": ["mapped"],
    "genres": ["genre_pieces"],
    "cast": ["mapped"],
    "countries": ["countries_split", "directors"],
}
# Those made from the current rows.
DERIVED_TABLES = [name for name in MODEL_TABLES if name != "current"]


@dataclass
class SilverModel:
    """Silver tables over the current rows of one catalog."""

    current: DataFrame
    junk: DataFrame
    aliases: DataFrame

    @cached_property
    def eligible(self) -> DataFrame:
        return clean.eligible_rows(self.current, self.junk)

    @cached_property
    def survivors(self) -> DataFrame:
        """Titles plus their two grouping keys."""
        return clean.survivors(clean.keyed_titles(self.eligible))

    @property
    def titles(self) -> DataFrame:
        return clean.silver_titles(self.survivors)

    @cached_property
    def mapped(self) -> DataFrame:
        """Eligible rows with their survivor id and the four list columns."""
        return clean.crosswalk(self.eligible, self.survivors, LIST_COLUMNS)

    @property
    def id_map(self) -> DataFrame:
        return self.mapped.select("original_show_id", "canonical_show_id")

    @cached_property
    def alias_rules(self) -> DataFrame:
        return bridges.validate_aliases(self.aliases)

    @cached_property
    def directors(self) -> DataFrame:
        return bridges.director_bridge(self.mapped, self.alias_rules)

    @cached_property
    def countries_split(self) -> DataFrame:
        """Countries per title as split, before imputation."""
        return bridges.country_bridge(self.mapped)

    @cached_property
    def countries(self) -> DataFrame:
        """The countries table: split countries with missing ones imputed."""
        return bridges.impute_countries(self.countries_split, self.directors)

    @cached_property
    def genre_pieces(self) -> DataFrame:
        return bridges.genre_pieces(self.mapped)

    @cached_property
    def genres(self) -> DataFrame:
        return bridges.repair_broken_genre(self.genre_pieces)

    @cached_property
    def cast(self) -> DataFrame:
        return bridges.cast_bridge(self.mapped)



class StoredSilver:
    """A silver model whose tables are read from a `TableStore` when first used.

    `names` maps model table names to other stored names, e.g. to read the
    published silver tables. With `source`, a table that isn't stored yet is
    written from it when first used, after those that it is made from.
    """

    def __init__(self, store: TableStore, names: dict[str, str] | None = None, source: SilverModel | None = None):
        self.store = store
        self.names = names or {}
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name in MODEL_TABLES:
            if self.source and not self.store.has(name):
                for part in MADE_FROM[name]:
                    self.source.__dict__[part] = getattr(self, part)
                self.store.write(getattr(self.source, name), name)
            df = self.store.read(self.names.get(name, name))
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @property
    def titles(self) -> DataFrame:
        return clean.silver_titles(self.survivors)

    @property
    def id_map(self) -> DataFrame:
        return self.mapped.select("original_show_id", "canonical_show_id")


def silver_store(spark: SparkSession, base_dir: str) -> TableStore:
    """Where the silver model of the catalog in `base_dir` is stored.

    A folder below the session's shared work folder, named for the inputs'
    paths and a fingerprint of their files: the model is rebuilt exactly
    when an input changes.
    """
    names = ["title_feed", "junk_directors", "director_aliases"]
    paths = [table_path(base_dir, n) for n in names]
    return TableStore(spark, work_dir(spark, "silver", *paths, input_fingerprint(spark, paths)))


def build_stored(store: TableStore, inputs: CatalogInputs) -> StoredSilver:
    """Write the model table by table; tables already written are kept.

    Each step reads the stored tables of the steps before it. A build that
    stopped part-way is finished by the next call without redoing its
    complete tables.
    """
    model = SilverModel(current=current_rows(inputs.feed), junk=inputs.junk, aliases=inputs.aliases)
    for name in MODEL_TABLES:
        model.__dict__[name] = store.read(name) if store.has(name) else store.put(getattr(model, name), name)
    return StoredSilver(store)


def stored_silver(spark: SparkSession, base_dir: str) -> StoredSilver:
    """The silver model of the catalog in `base_dir`; each table is built when first used and then kept."""
    inputs = load_catalog(spark, base_dir)
    source = SilverModel(current=current_rows(inputs.feed), junk=inputs.junk, aliases=inputs.aliases)
    model = StoredSilver(silver_store(spark, base_dir), source=source)
    # faulty rules stop every job, before anything else is written
    model.alias_rules
    return model
