"""Data tests: row-level rules and unique, not-null and foreign key checks.

All row rules on a table share one scan. All key checks on the same columns share one shuffle, which
counts rows per key and table. Tables are not joined to each other, so duplicate or skewed keys
cause no fan-out.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from strongroom.functions.hashing import compact_key
from strongroom.operators.joins import narrowing
from strongroom.operators.size import are_keys_broadcastable, estimated_bytes
from strongroom.session import once, run_concurrently


class DataTestError(Exception):
    """Raised for a report with failed tests."""


@dataclass(frozen=True)
class RowRule:
    """Row-level check that fails for each row where `fails` is true."""

    name: str
    table: str
    fails: Column


@dataclass(frozen=True)
class KeyCheck:
    """Base class for checks computed from per-key row counts in one or more tables."""

    name: str
    table: str
    key: tuple[str, ...]

    def tables(self) -> set[str]:
        """Return the tables whose rows must be counted."""
        return {self.table}

    def failures(self) -> str:
        """Return SQL for a key's failing row count, given one row count column per table."""
        raise NotImplementedError

    def _lacks_value(self) -> str:
        return " or ".join(f"{column} is null" for column in self.key)


class Unique(KeyCheck):
    """Fails for each row with a duplicate key, excluding the first occurrence."""

    def failures(self) -> str:
        return f"greatest({self.table} - 1, 0)"


class NotNull(KeyCheck):
    """Fails for each row with a null in its key."""

    def failures(self) -> str:
        return f"if({self._lacks_value()}, {self.table}, 0)"


@dataclass(frozen=True)
class ForeignKey(KeyCheck):
    """Fails for each row whose key has no nulls and is missing from `parent`."""

    parent: str

    def tables(self) -> set[str]:
        return {self.table, self.parent}

    def failures(self) -> str:
        return f"if({self._lacks_value()} or {self.parent} > 0, 0, {self.table})"


Check = RowRule | KeyCheck
Scopes = Mapping[str, DataFrame]


class Report:
    """Results of running checks on named tables. Every check runs, even if others fail.

    `scopes` optionally maps a key's first column to the exact values to test. Key data larger than
    `narrow_above` bytes is pre-filtered to a superset of its scope before the shuffle.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        checks: Iterable[Check],
        scopes: Scopes | None = None,
        narrow_above: int = 0,
    ):
        groups = defaultdict(list)
        for check in checks:
            groups[check.table if isinstance(check, RowRule) else check.key].append(
                check
            )
        if not groups:
            raise ValueError("no data test is selected")
        self._tables = tables
        self._groups = list(groups.values())
        self._scopes = scopes or {}
        self._narrow_above = narrow_above
        self._narrowings = {
            column: once(partial(narrowing, scope))
            for column, scope in self._scopes.items()
        }
        self._spark = next(iter(tables.values())).sparkSession

    @cached_property
    def results(self) -> DataFrame:
        """One row per test, with columns `test_name`, `rows_checked`, `failures` and `passed`."""
        dfs = run_concurrently(self._spark, self._evaluate, self._groups)
        return reduce(DataFrame.unionByName, dfs).withColumn(
            "passed", col("failures") == 0
        )

    @cached_property
    def failures(self) -> dict[str, int]:
        """The number of failing rows, keyed by test name."""
        group_results = run_concurrently(
            self._spark, self._collect_failures, self._groups
        )
        return {row.test_name: row.failures for rows in group_results for row in rows}

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return not any(self.failures.values())

    def raise_on_failure(self) -> None:
        """Raise a `DataTestError` listing the failed tests, if there are any."""
        if failed := [
            f"{name} ({count} rows)" for name, count in self.failures.items() if count
        ]:
            raise DataTestError(f"data tests failed: {', '.join(failed)}")

    def _collect_failures(self, group: Sequence[Check]) -> list[Row]:
        """Collect a group's results, applying the exact scope only if the first pass has failures.

        Out-of-scope keys can only add failures, so a clean first pass is conclusive.
        """
        results = self._evaluate(group, exactly=False).collect()
        is_scoped = isinstance(group[0], KeyCheck) and group[0].key[0] in self._scopes
        if is_scoped and any(row.failures for row in results):
            return self._evaluate(group).collect()
        return results

    def _evaluate(self, group: Sequence[Check], exactly: bool = True) -> DataFrame:
        if isinstance(group[0], RowRule):
            return _apply_rules(self._tables[group[0].table], group)
        table_names = sorted(set().union(*(check.tables() for check in group)))
        tables = {name: self._tables[name] for name in table_names}
        key = group[0].key
        if key[0] not in self._scopes:
            return _check_key(tables, group)
        key_bytes = sum(estimated_bytes(df.select(*key)) for df in tables.values())
        prefilter = (
            self._narrowings[key[0]]() if key_bytes > self._narrow_above else None
        )
        return _check_key(
            tables, group, prefilter, self._scopes[key[0]] if exactly else None
        )


def _apply_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    flags_df = df.select(*(rule.fails.alias(rule.name) for rule in rules))
    return _aggregate_test_results(
        flags_df, {rule.name: ("count(*)", f"count_if({rule.name})") for rule in rules}
    )


def _check_key(
    tables: Mapping[str, DataFrame],
    checks: Sequence[KeyCheck],
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    key = checks[0].key
    tagged_dfs = (
        df.selectExpr(*key, f"'{name}' as _table") for name, df in tables.items()
    )
    keys = reduce(DataFrame.unionByName, tagged_dfs)
    count_exprs = (expr(f"count_if(_table = '{name}') as {name}") for name in tables)
    key_counts = (
        _compact_keys(prefilter(keys) if prefilter else keys)
        .groupBy(*key)
        .agg(*count_exprs)
    )
    if scope is not None:
        # The pre-filter reduces the shuffle, but allows false positives when the scope is large.
        scope_keys = (
            _compact_keys(scope)
            .distinct()
            .hint("broadcast" if are_keys_broadcastable(scope) else "merge")
        )
        key_counts = key_counts.join(scope_keys, key[0], "left_semi")
    agg_exprs = {
        check.name: (f"sum({check.table})", f"sum({check.failures()})")
        for check in checks
    }
    return _aggregate_test_results(key_counts, agg_exprs)


def _compact_keys(df: DataFrame) -> DataFrame:
    columns = (
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name.endswith("hash_key")
    )
    return df.withColumns({name: compact_key(name) for name in columns})


def _aggregate_test_results(
    df: DataFrame, agg_exprs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute each test's checked and failed counts in one pass and return one row per test."""
    structs_sql = ", ".join(
        f"struct('{name}' test_name, nvl({checked}, 0) rows_checked, nvl({failed}, 0) failures)"
        for name, (checked, failed) in agg_exprs.items()
    )
    return df.selectExpr(f"array({structs_sql}) as tests").selectExpr("inline(tests)")
