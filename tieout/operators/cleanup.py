"""Named, ordered rules that normalize join keys across two systems."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import all_of

TextFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class Rewrite:
    """Apply ``function`` to each of ``columns``."""

    name: str
    columns: tuple[str, ...]
    function: TextFunction


@dataclass(frozen=True)
class DropRows:
    """Drop rows where any of ``columns`` equals ``value``. Nulls are kept."""

    name: str
    columns: tuple[str, ...]
    value: str


@dataclass(frozen=True)
class Cleanup:
    """Cleanup rules applied in order, skipping columns missing from the DataFrame.

    Several rules may share a name.
    """

    rules: tuple[Rewrite | DropRows, ...] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        rewritten, keep_condition = self.expressions(df.columns)
        return df.filter(keep_condition).withColumns(rewritten)

    def expressions(self, columns: Sequence[str]) -> tuple[dict[str, Column], Column]:
        """Return the expressions for the rewritten columns and the condition for keeping a row."""
        rewritten: dict[str, Column] = {}
        conditions = []
        for rule in self.rules:
            for name in (name for name in rule.columns if name in columns):
                value = rewritten[name] if name in rewritten else F.col(name)
                if isinstance(rule, Rewrite):
                    rewritten[name] = rule.function(value)
                else:
                    conditions.append(~value.eqNullSafe(rule.value))
        return rewritten, all_of(conditions)

    def without(self, *names: str) -> Cleanup:
        """Return a copy that excludes the named rules."""
        unknown = set(names) - {rule.name for rule in self.rules}
        if unknown:
            raise ValueError(f"unknown cleanup rules: {sorted(unknown)}")
        return Cleanup(tuple(rule for rule in self.rules if rule.name not in names))


def apply_cleanup_variants(
    df: DataFrame, cleanups: Mapping[str, Cleanup], label_col: str
) -> DataFrame:
    """Apply several cleanups in one pass, recording each output row's variant in ``label_col``."""
    variant_exprs = {
        name: cleanup.expressions(df.columns) for name, cleanup in cleanups.items()
    }
    rewritten_cols = sorted(
        {column for rewritten, _ in variant_exprs.values() for column in rewritten}
    )
    variants = [
        F.struct(
            F.when(keep_condition, name).alias(label_col),
            *[
                rewritten.get(column, F.col(column)).alias(column)
                for column in rewritten_cols
            ],
        )
        for name, (rewritten, keep_condition) in variant_exprs.items()
    ]
    stacked_df = df.select(
        *df.drop(*rewritten_cols).columns, F.inline(F.array(variants))
    )
    return stacked_df.filter(F.col(label_col).isNotNull())


def replace_text(old: str, new: str) -> TextFunction:
    """Replace every literal occurrence of ``old``."""
    return lambda text: F.replace(text, F.lit(old), F.lit(new))


def replace_pattern(pattern: str, replacement: str) -> TextFunction:
    """Replace every match of a Java regular expression."""
    return lambda text: F.regexp_replace(text, pattern, replacement)


def or_blank(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))
