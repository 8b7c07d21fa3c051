"""Data quality tests: find rows or values that violate a constraint and report the results."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from marketlens.functions.numbers import sum_or_zero
from marketlens.operators.joins import skew_join
from marketlens.operators.reports import union_all


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("row_count"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, each with its ``row_count``."""
    counts = _value_counts(df.filter(col(column).isNotNull()), column)
    return counts.filter(col("row_count") > 1)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the non-null values not in ``accepted``, each with its ``row_count``."""
    return _value_counts(df.filter(_is_unaccepted(col(column), accepted)), column)


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent row."""
    parent_keys = parent.select(col(parent_column or column).alias(column)).distinct()
    return skew_join(
        child.filter(col(column).isNotNull()), parent_keys, [column], "left_anti"
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions a row satisfies, in the order given."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def _is_unaccepted(value: Column, accepted: Sequence[str]) -> Column:
    return value.isNotNull() & ~value.isin(*accepted)


@dataclass(frozen=True)
class ColumnChecks:
    """The data quality tests declared for one column of a model.

    ``parent`` names the referenced model. Its column of the same name must contain every non-null
    value of this column.
    """

    model: str
    column: str
    unique: bool = False
    not_null: bool = False
    accepted: Sequence[str] | None = None
    parent: str | None = None

    def __post_init__(self) -> None:
        if not self.tests:
            raise ValueError(f"No test is declared for {self.model}.{self.column}")

    @property
    def domain(self) -> tuple[str, str]:
        """The referenced ``(model, column)``, or this column's own if it has no parent."""
        return self.parent or self.model, self.column

    @property
    def tests(self) -> list[str]:
        """The names of the declared tests."""
        declared = {
            "unique": self.unique,
            "not_null": self.not_null,
            "accepted_values": self.accepted is not None,
            "relationships": self.parent is not None,
        }
        return [test for test, is_declared in declared.items() if is_declared]


def build_quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[ColumnChecks]
) -> DataFrame:
    """Return one row per declared test, with its number of ``failures`` and whether it ``passed``.

    ``unique`` and ``accepted_values`` count failing values, while ``not_null`` and
    ``relationships`` count failing rows. Each model is scanned once. A key's values are counted
    together with the foreign keys that reference it, and every test is evaluated on those counts.
    """
    # Map each tested or referenced column to its own model, followed by the referencing models.
    domain_models: dict[tuple[str, str], list[str]] = {}
    for check in checks:
        model_names = domain_models.setdefault(check.domain, [check.domain[0]])
        model_names += [check.model] * (check.model not in model_names)
    dtypes = [
        models[model].schema[column].dataType.simpleString()
        for model, column in domain_models
    ]
    value_cols = {dtype: f"value_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes))}

    model_structs = defaultdict(list)
    for domain_id, ((_, column), model_names) in enumerate(domain_models.items()):
        typed_values = [
            (col(column) if dtype == dtypes[domain_id] else lit(None))
            .cast(dtype)
            .alias(name)
            for dtype, name in value_cols.items()
        ]
        for model_index, model in enumerate(model_names):
            id_cols = lit(domain_id).alias("domain"), lit(model_index).alias("holder")
            model_structs[model].append(struct(*id_cols, *typed_values))
    max_models = max(map(len, domain_models.values()))
    counts = (
        union_all(
            models[model].select(inline(array(*structs)))
            for model, structs in model_structs.items()
        )
        .groupBy("domain", *value_cols.values())
        .agg(
            *(
                count_if(col("holder") == n).alias(f"rows_{n}")
                for n in range(max_models)
            )
        )
    )

    results = []
    for check in checks:
        domain_id = list(domain_models).index(check.domain)
        row_count = col(f"rows_{domain_models[check.domain].index(check.model)}")
        count_in_domain = when(col("domain") == domain_id, row_count)
        results += _build_check_aggregates(
            check, col(value_cols[dtypes[domain_id]]), count_in_domain, col("rows_0")
        )
    report = counts.agg(array(*results).alias("outcomes")).select(inline("outcomes"))
    return report.withColumn("passed", col("failures") == 0)


def _build_check_aggregates(
    check: ColumnChecks, value: Column, row_count: Column, parent_count: Column
) -> list[Column]:
    """Build one aggregate over the value counts per declared test, each yielding a report row."""
    failure_aggs = {
        "unique": lambda: count_if(value.isNotNull() & (row_count > 1)),
        "not_null": lambda: sum_or_zero(when(value.isNull(), row_count)),
        "accepted_values": lambda: count_if(
            _is_unaccepted(value, check.accepted) & (row_count > 0)
        ),
        "relationships": lambda: sum_or_zero(
            when(value.isNotNull() & (parent_count == 0), row_count)
        ),
    }
    id_cols = lit(check.model).alias("model_name"), lit(check.column).alias(
        "column_name"
    )
    return [
        struct(
            *id_cols,
            lit(test).alias("test_name"),
            failure_aggs[test]().alias("failures"),
        )
        for test in check.tests
    ]
