"""Build the labelled dataset used to train models."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from hazecast.functions.parsing import parse_number
from hazecast.functions.sql import column_list, double_array, is_finite, with_columns
from hazecast.operators.cleaning import nullify_non_finite, build_station_series
from hazecast.operators.features import NUMERIC_FEATURES, TARGETS, add_features
from hazecast.operators.indexing import INDEX_COLUMNS
from hazecast.operators.series import PartitionLayout, Series
from hazecast.operators.splits import (
    FOLD,
    IS_LABELLED,
    IS_TRAIN,
    LABEL,
    SEED,
    TEST_SHARE,
    add_label,
    split_each_station,
    split_randomly,
)
from hazecast.schema import (
    MEASURES,
    READING_KEY,
    STATION,
    TS,
    UnusableDataError,
    get_existing_columns,
    require_columns,
)
from hazecast.scratch import checkpoint, scratch_scope

EXAMPLE_COLUMNS = (*READING_KEY, "split", LABEL)

# A packed example's inputs, followed by its label.
VALUES_AND_LABEL = f"concat(values, array({LABEL}))"

# Numeric columns that are never inputs: ids, sequence numbers, the AQI itself and its targets.
_EXCLUDED_INPUT_PATTERN = re.compile(rf".*_(id|seq)|aqi|aqi_target_.*|{LABEL}")

# Columns excluded regardless of type: keys, lineage metadata and label-derived columns.
EXCLUDED_INPUTS = frozenset(
    ("timestamp", "source", "city", STATION, "_id")
    + ("inserted_at", "pipeline_run_date", "backfill_date")
    + ("aqi", "aqi_category", LABEL, *TARGETS)
)

_KNOWN_INPUTS = frozenset((*MEASURES, *NUMERIC_FEATURES, *INDEX_COLUMNS))


def get_input_column(name: str) -> str:
    """Return an input's column name in the examples. Unknown names are hex-encoded, since they may
    contain any text, differ only in case or collide with a column such as ``split``."""
    return name if name in _KNOWN_INPUTS else f"_input_{name.encode().hex()}"


def get_input_names(df: DataFrame) -> tuple[str, ...]:
    """Return the default model inputs in ``df``: measures and numeric features, never the AQI."""
    return get_existing_columns(df, (*MEASURES, *NUMERIC_FEATURES))


def get_extra_numeric_columns(store: DataFrame) -> tuple[str, ...]:
    """Return the numeric columns usable as inputs beyond the defaults, such as sub-indices."""
    excluded = EXCLUDED_INPUTS.union(get_input_names(store))
    numeric_columns = (
        column.name
        for column in store.schema
        if isinstance(column.dataType, NumericType)
    )
    return tuple(
        name
        for name in numeric_columns
        if name not in excluded and not _EXCLUDED_INPUT_PATTERN.fullmatch(name)
    )


def cast_text_inputs(store: DataFrame) -> DataFrame:
    """Parse string columns that could be inputs as numbers; unparseable values become null."""
    string_columns = (
        column.name
        for column in store.schema
        if isinstance(column.dataType, StringType)
    )
    names = set(string_columns).difference(EXCLUDED_INPUTS - {"aqi"}, [TS])
    return with_columns(
        store, {name: parse_number(column_list([name])) for name in names}
    )


def _sanitize_name(name: str) -> str:
    return name if name.isidentifier() else get_input_column(name)


def sanitize_input_names(store: DataFrame, extra_inputs: Sequence[str]) -> DataFrame:
    """Rename inputs whose names need quoting, which Spark's Arrow operations do not support."""
    return store.withColumnsRenamed(
        {name: _sanitize_name(name) for name in extra_inputs}
    )


def get_source_columns(
    store: DataFrame, extra_inputs: Sequence[str] = ()
) -> tuple[str, ...]:
    """Return the feature store columns that inputs are read or derived from."""
    return get_existing_columns(
        store, (*MEASURES, "aqi", *map(_sanitize_name, extra_inputs))
    )


def build_stored_series(store: DataFrame, extra_inputs: Sequence[str] = ()) -> Series:
    """Build each station's series of measures and AQI from the latest stored row per timestamp."""
    store = sanitize_input_names(store, extra_inputs)
    return build_station_series(store, get_source_columns(store, extra_inputs))


def build_split_labels(
    store: DataFrame, test_fraction: float = TEST_SHARE
) -> DataFrame:
    """Build the examples with their AQI, label and split but no inputs, which is far cheaper."""
    require_columns(store, ["aqi"], "the feature store")
    labelled = add_label(build_station_series(store, ["aqi"]))
    return split_each_station(labelled, test_fraction).where(IS_LABELLED).rows()


def build_split_series(
    store: DataFrame,
    test_fraction: float = TEST_SHARE,
    extra_inputs: Sequence[str] = (),
    folds: int = 0,
) -> Series:
    """Add label and split to ``build_stored_series``, without features; keep unlabelled rows."""
    require_columns(store, ["aqi"], "the feature store")
    return split_each_station(
        add_label(build_stored_series(store, extra_inputs)), test_fraction, folds
    )


def build_example_series(
    store: DataFrame,
    test_fraction: float = TEST_SHARE,
    extra_inputs: Sequence[str] = (),
    use_stored_features: bool = False,
    folds: int = 0,
) -> Series:
    """Return every row that has a next-day AQI, with its inputs and per-station time-based split.

    With ``use_stored_features``, the store's feature columns are used as is, not recomputed.
    """
    stored_inputs = (
        (*extra_inputs, *NUMERIC_FEATURES) if use_stored_features else extra_inputs
    )
    series = build_split_series(store, test_fraction, stored_inputs, folds)
    if not use_stored_features:
        series = add_features(series, target_days=0).drop("aqi_category")
    return series.where(IS_LABELLED)


def build_untimed_examples(
    df: DataFrame,
    order_column: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    extra_inputs: Sequence[str] = (),
) -> DataFrame:
    """Build examples from a table without timestamps, whose ``order_column`` is unique per row.

    Labels follow that order within each station. No features are derived, and rows are split at
    random because there is no time period to test on.
    """
    require_columns(df, [STATION, order_column, "aqi"], "a table without times")
    names = dict.fromkeys(
        [STATION, order_column, "aqi", *get_input_names(df), *extra_inputs]
    )
    cleaned = nullify_non_finite(df.select(*(column_list([name]) for name in names)))
    labelled = add_label(Series.of(cleaned, order=[order_column])).where(IS_LABELLED)
    return split_randomly(labelled.rows(), [order_column], test_fraction, seed)


@dataclass(frozen=True)
class StoredExamples:
    """Materialised examples, with their inputs packed into the array ``values`` in ``names`` order.

    Training scans all inputs many times, and one array is much faster to read than 96 columns.
    If ``layout`` is set, the examples keep the source series' partitioning: the rows of each
    station that is not a hot key are contiguous within a single partition.
    """

    packed: DataFrame
    names: tuple[str, ...]
    keys: tuple[str, ...] = READING_KEY
    layout: PartitionLayout | None = None

    @classmethod
    def of(
        cls,
        store: DataFrame,
        test_fraction: float = TEST_SHARE,
        extra_inputs: Sequence[str] = (),
        use_stored_features: bool = False,
        folds: int = 0,
    ) -> Self:
        """Run ``build_example_series`` on a feature store and materialise the result."""
        with scratch_scope(store.sparkSession):
            series = build_example_series(
                store, test_fraction, extra_inputs, use_stored_features, folds
            )
            examples = series.rows()
            names = (
                *get_input_names(examples),
                *get_existing_columns(store, extra_inputs),
            )
            stored_examples = cls.pack(examples, list(map(_sanitize_name, names)))
            return replace(stored_examples, names=names, layout=series.layout)

    @classmethod
    def pack(
        cls,
        examples: DataFrame,
        columns: Sequence[str],
        keys: Sequence[str] = READING_KEY,
    ) -> Self:
        """Checkpoint labelled and split rows, packing ``columns`` into their input array."""
        values_expr = (
            f"{double_array(column_list([name]) for name in columns)} AS values"
        )
        names = (*keys, "split", LABEL, "aqi", *get_existing_columns(examples, [FOLD]))
        passthrough_columns = (column_list([name]) for name in names)
        return cls(
            checkpoint(examples.selectExpr(*passthrough_columns, values_expr)),
            tuple(columns),
            tuple(keys),
        )

    def rows(self) -> DataFrame:
        """Return the examples with one column per input, named by ``get_input_column``."""
        input_exprs = (
            f"values[{i}] AS {get_input_column(name)}"
            for i, name in enumerate(self.names)
        )
        return self.packed.selectExpr("*", *input_exprs).drop("values")


@dataclass(frozen=True)
class TrainingSet:
    """All examples in ``rows``, and the training split in ``train``; only fit on the latter.

    ``inputs`` lists, in order, the inputs that have a value in at least one training row.
    ``train`` holds them in the array ``values``.
    """

    rows: DataFrame
    train: DataFrame
    inputs: tuple[str, ...]
    train_rows: int
    test_rows: int
    keys: tuple[str, ...] = READING_KEY

    def spread_train_rows(self, n_partitions: int) -> DataFrame:
        """Repartition the training rows evenly, regardless of skew in station sizes."""
        return self.train.repartition(n_partitions, *self.keys)


def build_training_set(
    store: DataFrame,
    test_fraction: float = TEST_SHARE,
    all_numeric: bool = False,
    use_stored_features: bool = False,
    order_column: str = "doc_id",
    seed: int = SEED,
    folds: int = 0,
) -> TrainingSet:
    """Build and materialise the examples; raise ``UnusableDataError`` if unfit for training.

    With ``all_numeric``, the columns from ``get_extra_numeric_columns`` are inputs too.
    ``order_column`` and ``seed`` are only needed for tables without a timestamp column; see
    ``build_untimed_examples``. ``folds`` only applies to tables with one; see
    ``split_each_station``.
    """
    extra_inputs = (
        get_extra_numeric_columns(store.drop(order_column)) if all_numeric else ()
    )
    if TS in store.columns:
        examples = StoredExamples.of(
            store, test_fraction, extra_inputs, use_stored_features, folds
        )
        return validate_examples(examples)
    with scratch_scope(store.sparkSession):
        rows = build_untimed_examples(
            store, order_column, test_fraction, seed, extra_inputs
        )
        columns = (*get_input_names(rows), *extra_inputs)
        return validate_examples(
            StoredExamples.pack(rows, columns, (order_column, STATION))
        )


def validate_examples(examples: StoredExamples) -> TrainingSet:
    """Find the usable inputs; raise ``UnusableData`` without any, or if the label is constant."""
    indices = range(len(examples.names))
    has_values = ", ".join(
        f"max(is_train AND {is_finite(f'values[{i}]')})" for i in indices
    )
    flagged = examples.packed.selectExpr(f"{IS_TRAIN} AS is_train", LABEL, "values")
    stats = flagged.selectExpr(
        f"array({has_values}) AS has_values",
        "count_if(is_train) AS train_rows",
        "count_if(NOT is_train) AS test_rows",
        f"min({LABEL}) < max({LABEL}) AS label_varies",
    ).first()
    if not stats.train_rows + stats.test_rows:
        raise UnusableDataError(
            "no stored row has an index one day later to learn from"
        )
    usable_indices = [i for i in indices if stats.has_values[i]]
    if not usable_indices:
        raise UnusableDataError("no input has a value on any train row")
    if not stats.label_varies:
        raise UnusableDataError("the label is constant")

    train = examples.packed.where(IS_TRAIN)
    if len(usable_indices) < len(examples.names):
        train = with_columns(
            train, {"values": double_array(f"values[{i}]" for i in usable_indices)}
        )
    inputs = tuple(examples.names[i] for i in usable_indices)
    row_counts = (stats.train_rows, stats.test_rows)
    return TrainingSet(examples.rows(), train, inputs, *row_counts, examples.keys)
