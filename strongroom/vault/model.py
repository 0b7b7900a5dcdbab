"""Vault table definitions and the logic that derives each table from raw rows.

Hubs and links keep the earliest row per key, and satellites keep the earliest row per state. All
other columns act as tie-breakers, so a table's content depends only on the set of raw rows, not on
their order or batching. This makes loads idempotent and safe to run incrementally or out
of order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from strongroom.functions.hashing import hashdiff
from strongroom.functions.money import format_amount
from strongroom.operators.pick import first_per_key, flag_duplicates
from strongroom.operators.skew import apply_partitioned_by_key
from strongroom.schema import LOAD_COLUMNS, PII_COLUMNS, typed_columns
from strongroom.sources.table import LOAD_MONTH, TimePartitioning, TableSpec


@dataclass(frozen=True, kw_only=True, eq=False)
class VaultSpec(TableSpec):
    """A hub or link that keeps the earliest row per key, using `ties` as tie-breaker columns.

    `recurs` indicates that many raw rows are identical in this table's columns except for the load
    date, as is typical of customers.
    """

    layer: str = "vault"
    split: TimePartitioning = LOAD_MONTH
    ties: tuple[str, ...]
    recurs: bool

    @property
    def hash_key(self) -> str:
        """The name of the hash key column."""
        return self.key[0]

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that form the deduplication key."""
        return self.key

    def keyed(self, raw_df: DataFrame) -> DataFrame:
        """Rename the transaction hash key to its vault name and drop rows with null `hash_key`."""
        renamed_df = raw_df.withColumnRenamed("transaction_hash_key", "link_hash_key")
        return renamed_df.filter(isnotnull(self.hash_key))

    def hash_keys_in(self, raw_df: DataFrame) -> DataFrame:
        """Select the non-null hash keys from the raw rows."""
        return self.keyed(raw_df).select(self.hash_key)

    def sightings(self, raw_df: DataFrame) -> DataFrame:
        """Return the candidate rows for deduplication, projected to the table's columns."""
        return self._condensed(raw_df)

    def converge(self, candidates_df: DataFrame, **aggregations: Column) -> DataFrame:
        """Deduplicate candidates, keeping the earliest row per `identity`."""
        projected_df = candidates_df.select(*self.columns)
        return first_per_key(
            projected_df, self.identity, ["load_date", *self.ties], **aggregations
        )

    def to_stored(self, deduplicated_df: DataFrame) -> DataFrame:
        """Return deduplicated rows in the table's storage schema."""
        return deduplicated_df

    def derive(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows visible to readers after loading exactly `raw_df`."""
        return self.converge(self.sightings(raw_df))

    def first_load(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows to write when loading `raw_df` into an empty table."""
        return self.derive(raw_df)

    def _condensed(self, raw_df: DataFrame) -> DataFrame:
        content_cols = [
            name for name in self.columns if name not in ("hashdiff", "load_date")
        ]
        if self.recurs:
            # Deduplicate with a hash aggregate first to avoid sorting and fingerprinting most rows.
            return (
                self.keyed(raw_df)
                .groupBy(*content_cols)
                .agg(F.min("load_date").alias("load_date"))
            )
        return self.keyed(raw_df).select(*content_cols, "load_date")


@dataclass(frozen=True, kw_only=True, eq=False)
class Satellite(VaultSpec):
    """The history of a hub's or link's `attributes`: at most one version per state and per second.

    Reversions to a previous state are not recorded. Among states first seen in the same second, the
    smallest hashdiff becomes the version. The rest are stored as hidden rows, so later duplicates
    are not treated as new and one can be promoted if late-arriving data backdates that version.
    """

    attributes: tuple[str, ...]
    hidden_flag: str = "is_shadowed"

    @property
    def identity(self) -> tuple[str, ...]:
        return (self.hash_key, "hashdiff")

    def hashdiff(self) -> Column:
        """Hash the attributes for change detection."""
        string_cols = (
            (
                format_amount(name)
                if self.columns[name] == "double"
                else expr(f"string({name})")
            )
            for name in self.attributes
        )
        return hashdiff(*string_cols)

    def sightings(self, raw_df: DataFrame) -> DataFrame:
        return self._condensed(raw_df).withColumn("hashdiff", self.hashdiff())

    def states(self, raw_df: DataFrame) -> DataFrame:
        """Return the earliest row per hash key and hashdiff."""
        return self.converge(self.sightings(raw_df))

    def versions(self, states_df: DataFrame, **aggregations: Column) -> DataFrame:
        """Return the state with the smallest hashdiff per hash key and load date."""
        return first_per_key(states_df, self.key, ["hashdiff"], **aggregations)

    def to_stored(self, deduplicated_df: DataFrame) -> DataFrame:
        return flag_duplicates(
            deduplicated_df, self.key, ["hashdiff"], self.hidden_flag
        )

    def derive(self, raw_df: DataFrame) -> DataFrame:
        return self._from_states(raw_df, self.versions)

    def first_load(self, raw_df: DataFrame) -> DataFrame:
        return self._from_states(raw_df, self.to_stored)

    def _from_states(
        self, raw_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute the equivalent of `transform(self.states(raw_df))` with fewer shuffles."""

        def build_history(df: DataFrame) -> DataFrame:
            return transform(self.converge(df.withColumn("hashdiff", self.hashdiff())))

        return apply_partitioned_by_key(
            self._condensed(raw_df),
            [self.hash_key],
            build_history,
            like=self.keyed(raw_df),
        )


def first_seen(
    name: str,
    key: str,
    columns: tuple[str, ...],
    ties: tuple[str, ...],
    recurs: bool = True,
) -> VaultSpec:
    """Define a hub or link."""
    column_types = typed_columns(*columns, *LOAD_COLUMNS)
    return VaultSpec(
        name=name,
        columns=column_types,
        key=(key,),
        order=(key,),
        ties=ties,
        recurs=recurs,
    )


def define_satellite(
    name: str, parent: VaultSpec, attributes: tuple[str, ...]
) -> Satellite:
    """Define a satellite that tracks the given attributes of a hub or link."""
    key = (parent.hash_key, "load_date")
    return Satellite(
        name=name,
        columns=typed_columns(parent.hash_key, *attributes, "hashdiff", *LOAD_COLUMNS),
        key=key,
        order=key,
        ties=("record_source", *attributes),
        recurs=parent.recurs,
        attributes=attributes,
    )


PARTY_KEYS = ("customer_hash_key", "merchant_hash_key", "account_hash_key")

HUB_CUSTOMER = first_seen(
    "hub_customer",
    key="customer_hash_key",
    columns=("customer_id", "customer_hash_key"),
    ties=("record_source", "customer_id"),
)
HUB_ACCOUNT = first_seen(
    "hub_account",
    key="account_hash_key",
    columns=("account_hash_key", "account_id"),
    ties=("record_source", "account_id"),
)
HUB_MERCHANT = first_seen(
    "hub_merchant",
    key="merchant_hash_key",
    columns=("merchant_id", "merchant_hash_key", "merchant_name", "category"),
    ties=("merchant_name", "category", "record_source", "merchant_id"),
)
LINK_TRANSACTION = first_seen(
    "link_transaction",
    key="link_hash_key",
    columns=("link_hash_key", *PARTY_KEYS, "transaction_id"),
    ties=(*PARTY_KEYS, "record_source", "transaction_id"),
    recurs=False,
)
SAT_TRANSACTION = define_satellite(
    "sat_transaction_details",
    parent=LINK_TRANSACTION,
    attributes=("amount", "currency", "status", "category", "is_suspicious"),
)
SAT_CUSTOMER = define_satellite(
    "sat_customer_info", parent=HUB_CUSTOMER, attributes=PII_COLUMNS
)

HUBS = (HUB_CUSTOMER, HUB_ACCOUNT, HUB_MERCHANT)
LINKS = (LINK_TRANSACTION,)
SATELLITES = (SAT_TRANSACTION, SAT_CUSTOMER)
VAULT_TABLES = (*HUBS, *LINKS, *SATELLITES)
