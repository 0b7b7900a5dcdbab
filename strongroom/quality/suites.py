"""Data test suites for the raw table, an adopted vault and a refreshed warehouse."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, nanvl, rint

from strongroom.functions.hashing import hash_key
from strongroom.functions.time import parse_event_time
from strongroom.marts.build import MARTS
from strongroom.quality.checks import (
    Check,
    NotNull,
    Report,
    ForeignKey,
    RowRule,
    Unique,
)
from strongroom.schema import COUNTRIES, CURRENCIES, HASH_KEYS, STATUSES
from strongroom.session import run_concurrently
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.model import HUBS, LINKS, SAT_CUSTOMER, VAULT_TABLES


def _select_checks(checks: list[Check], tables: Collection[str] | None) -> list[Check]:
    if tables is None:
        return checks
    known = {check.table for check in checks}
    if unknown := set(tables) - known:
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose from {sorted(known)}"
        )
    return [check for check in checks if check.table in tables]


def check_raw(raw: DataFrame) -> Report:
    """Check raw rows against rules not enforced at ingestion. Accepted-value checks allow nulls."""
    cents = col("amount") * 100
    mismatches = (
        ~hash_key(source).eqNullSafe(col(key)) for key, source in HASH_KEYS.items()
    )
    failure_conditions = {
        "account_id_not_null": isnull("account_id"),
        "status_accepted": ~col("status").isin(*STATUSES),
        "currency_accepted": ~col("currency").isin(*CURRENCIES),
        "country_accepted": ~col("customer_country").isin(*COUNTRIES),
        "amount_two_places": nanvl(F.abs(cents - rint(cents)), lit(0.0)) > 0.001,
        "event_timestamp_readable": parse_event_time().isNull(),
        "hash_keys_match": reduce(or_, mismatches),
    }
    rules = [
        RowRule(name, "raw", condition)
        for name, condition in failure_conditions.items()
    ]
    return Report({"raw": raw}, rules)


def check_adopted_vault(
    hub: DataFrame,
    link: DataFrame,
    sat: DataFrame,
    selection: Collection[str] | None = None,
) -> Report:
    """Check another feed's customer hub, link and customer satellite before merging into them.

    `selection` limits the checks to a subset of 'hub', 'link' and 'sat'.
    """
    customer_key = ("customer_hash_key",)
    hashdiff_mismatch = ~SAT_CUSTOMER.hashdiff().eqNullSafe(col("hashdiff"))
    checks = [
        Unique("hub_key_unique", "hub", customer_key),
        Unique("link_key_unique", "link", ("link_hash_key",)),
        Unique("sat_key_unique", "sat", (*customer_key, "load_date")),
        RowRule("link_account_not_null", "link", isnull("account_hash_key")),
        ForeignKey("link_customer_in_hub", "link", customer_key, parent="hub"),
        ForeignKey("sat_customer_in_hub", "sat", customer_key, parent="hub"),
        ForeignKey("hub_has_satellite", "hub", customer_key, parent="sat"),
        RowRule("sat_hashdiff_matches", "sat", hashdiff_mismatch),
    ]
    return Report(
        {"hub": hub, "link": link, "sat": sat}, _select_checks(checks, selection)
    )


def check_warehouse(
    warehouse: Warehouse,
    selection: Collection[str] | None = None,
    touched_by: DataFrame | None = None,
    narrow_above: int = 0,
) -> Report:
    """Check that all keys are unique, vault keys are not null, and non-null foreign keys resolve.

    `selection` limits the checks to the named tables. `touched_by` limits them to the hash keys in
    the given raw rows, since loading those rows cannot affect any other keys.
    See `Report` for `narrow_above`.
    """
    specs = (*VAULT_TABLES, *MARTS)
    parents_by_key = {spec.hash_key: spec for spec in (*HUBS, *LINKS)}
    checks: list[Check] = [
        Unique(f"{spec.name}_key_unique", spec.name, spec.key) for spec in specs
    ]
    for spec in VAULT_TABLES:
        checks.append(NotNull(f"{spec.name}_key_filled", spec.name, spec.key))
        checks += [
            ForeignKey(
                f"{spec.name}_in_{parent.name}", spec.name, (column,), parent.name
            )
            for column, parent in parents_by_key.items()
            if column in spec.columns and parent is not spec
        ]
    tables = run_concurrently(
        warehouse.spark, lambda spec: (spec.name, warehouse.read(spec)), specs
    )
    scopes = {}
    if touched_by is not None:
        scopes = {
            key: parent.hash_keys_in(touched_by)
            for key, parent in parents_by_key.items()
        }
    return Report(dict(tables), _select_checks(checks, selection), scopes, narrow_above)
