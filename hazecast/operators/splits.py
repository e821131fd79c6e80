"""Next-day AQI labels and train/test splits."""

from decimal import Decimal

from pyspark.sql import DataFrame

from hazecast.functions.sql import double, hash_uniform, with_columns
from hazecast.operators.features import ROWS_PER_DAY
from hazecast.operators.series import BoundedWindowSpec, RunningAggregate, Series
from hazecast.schema import STATION, TS
from hazecast.scratch import materialize

LABEL = "target_aqi"
IS_LABELLED = f"{LABEL} IS NOT NULL"
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

# Column holding a training row's 1-based fold number.
FOLD = "_fold"

TEST_SHARE = 0.2
SEED = 42


def _train_count_sql(total: str, test_fraction: float) -> str:
    """Return SQL for the training set size, ``floor(total * (1 - test_fraction))``.

    Uses exact decimal arithmetic.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")
    train_fraction = 1 - Decimal(str(test_fraction))
    return f"bigint({total} * {train_fraction:f}BD)"


def _positional_split_sql(position: str, total: str, test_fraction: float) -> str:
    """Return SQL that assigns the earliest rows to the training set and the rest to the test set."""
    return (
        f"IF({position} <= {_train_count_sql(total, test_fraction)}, 'train', 'test')"
    )


def _fold(position: str, total: str, num_folds: int) -> str:
    """Return SQL that assigns contiguous, equal-sized folds; earlier folds take the remainder."""
    fold_size = f"({total} div {num_folds})"
    remainder = f"({total} % {num_folds})"
    row_index = f"({position} - 1)"
    return f"greatest({row_index} div ({fold_size} + 1), ({row_index} - {remainder}) div greatest({fold_size}, 1)) + 1"


def add_label(series: Series) -> Series:
    """Add ``target_aqi``: the AQI ``ROWS_PER_DAY`` rows ahead, or null if there is none."""

    def build_label_expr(window: str) -> dict[str, str]:
        return {LABEL: f"lead(aqi, {ROWS_PER_DAY}) OVER ({window})"}

    return series.with_nearby(
        BoundedWindowSpec(build_label_expr, ["aqi"], after=ROWS_PER_DAY)
    )


def split_each_station(
    labelled_series: Series, test_fraction: float = TEST_SHARE, num_folds: int = 0
) -> Series:
    """Add ``split``, assigning each station's latest labelled rows to the test set.

    Unlabelled rows are not counted but are kept, since later rows' features depend on them.
    With ``num_folds``, each station's training rows are assigned chronological folds; see ``FOLD``.
    """
    split_exprs = {
        "split": _positional_split_sql("_position", "_labelled", test_fraction)
    }
    if num_folds:
        split_exprs[FOLD] = _fold(
            "_position", _train_count_sql("_labelled", test_fraction), num_folds
        )
    return (
        labelled_series.with_running(
            {"_position": RunningAggregate("sum", f"CAST({IS_LABELLED} AS INT)")}
        )
        .with_totals({"_labelled": f"count({LABEL})"})
        .with_columns(split_exprs)
        .drop("_position", "_labelled")
    )


def split_at_global_cutoff(
    labelled_df: DataFrame, test_fraction: float = TEST_SHARE
) -> DataFrame:
    """Number all stations' labelled rows by time in ``row_position`` and split at a single cutoff.

    This prevents one station's training period from overlapping another's test period.
    """
    pooled_df = materialize(
        labelled_df.where(IS_LABELLED).selectExpr("*", "0 AS _pool"), "labelled"
    )
    numbered_series = Series.of(
        pooled_df, keys=["_pool"], order=[TS, STATION]
    ).with_running({"row_position": RunningAggregate("sum", "1")})
    split_sql = _positional_split_sql(
        "row_position", f"{pooled_df.count()}L", test_fraction
    )
    return numbered_series.with_columns({"split": split_sql}).rows().drop("_pool")


def split_randomly(
    df: DataFrame,
    id_columns: list[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` by hashing each row's ``id_columns``, so it is deterministic across runs."""
    split_sql = f"IF({hash_uniform(id_columns, seed)} < {double(test_fraction)}, 'test', 'train')"
    return with_columns(df, {"split": split_sql})
